-- Last free and first paid play of users with both tiers.
WITH p AS (SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) WHERE userId <> ''),
     both_ AS (SELECT userId FROM p GROUP BY userId
               HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0),
     f AS (SELECT * FROM p WHERE level = 'free' AND userId IN (SELECT userId FROM both_)
           QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1),
     q AS (SELECT * FROM p WHERE level = 'paid' AND userId IN (SELECT userId FROM both_)
           QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) = 1)
SELECT userId AS user_id, level, epoch_ms(ts) AS start_time, sessionId AS session_id,
       itemInSession AS item_in_session, song, artist FROM f
UNION ALL
SELECT userId, level, epoch_ms(ts), sessionId, itemInSession, song, artist FROM q
