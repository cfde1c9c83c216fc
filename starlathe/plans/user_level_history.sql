WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession) CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')),
marked AS (
  SELECT *, (lag(level) OVER w IS DISTINCT FROM level OR row_number() OVER w = 1)::INT AS fresh
  FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS version FROM marked),
stretches AS (
  SELECT user_id, version, any_value(level) AS level, min(ts) AS since, count(*) AS plays FROM numbered GROUP BY ALL)
SELECT user_id, CAST(version AS INT) AS version, level, make_timestamp(since * 1000) AS valid_from,
       make_timestamp(lead(since) OVER (PARTITION BY user_id ORDER BY version) * 1000) AS valid_to, plays
FROM stretches
