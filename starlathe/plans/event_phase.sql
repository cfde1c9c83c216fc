-- Marker events at or after each user event.
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log WHERE userId <> '')
SELECT a.userId AS user_id, a.sessionId AS session_id, a.itemInSession AS item_in_session, a.ts, a.page,
       (SELECT count(*) FROM e b WHERE b.userId = a.userId AND b.page = 'Submit Downgrade' AND b.ts >= a.ts) AS phase
FROM e a
