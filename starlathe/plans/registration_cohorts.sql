WITH u AS (
  SELECT userId, min(registration) AS since, bool_or(page = 'Submit Upgrade') AS up, bool_or(auth = 'Cancelled') AS gone
  FROM listen_log WHERE userId <> '' GROUP BY userId HAVING min(registration) IS NOT NULL)
SELECT CAST(date_trunc('month', make_timestamp(CAST(since AS BIGINT) * 1000)) AS DATE) AS cohort_month, count(*) AS users,
       count(*) FILTER (up) AS upgraded_users, count(*) FILTER (gone) AS cancelled_users,
       100.0 * count(*) FILTER (up) / count(*) AS pct_upgraded, 100.0 * count(*) FILTER (gone) / count(*) AS pct_cancelled
FROM u GROUP BY 1
