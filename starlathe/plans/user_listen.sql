-- Paid and free events of users on both tiers.
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log WHERE userId <> '')
SELECT userId AS user_id, count(*) FILTER (WHERE level = 'paid') AS paid_events,
       count(*) FILTER (WHERE level = 'free') AS free_events
FROM e GROUP BY userId HAVING paid_events > 0 AND free_events > 0
