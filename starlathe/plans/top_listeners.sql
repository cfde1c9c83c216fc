-- Five users with the most plays.
WITH c AS (SELECT userId AS user_id, CAST(NULL AS BIGINT) AS session_id, count(*) AS plays
           FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) WHERE userId <> '' GROUP BY userId)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank, user_id, session_id, plays
FROM c QUALIFY rank <= 5
