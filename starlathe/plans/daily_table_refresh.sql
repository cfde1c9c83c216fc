WITH files AS (SELECT DISTINCT source_file FROM listen_log),
     plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
     firsts AS (SELECT min(source_file) AS source_file FROM plays GROUP BY sessionId, itemInSession),
     added AS (SELECT f.source_file, count(x.source_file) AS plays_added FROM files f LEFT JOIN firsts x USING (source_file) GROUP BY 1),
     latest AS (SELECT f.source_file, userId, max_by(level, (ts, sessionId, itemInSession)) AS level
                FROM files f JOIN plays p ON p.source_file <= f.source_file WHERE regexp_full_match(userId, '[0-9]+') GROUP BY 1, 2)
SELECT source_file, plays_added, sum(plays_added) OVER (ORDER BY source_file) AS total_plays,
       (SELECT count(*) FROM latest l WHERE l.source_file = a.source_file) AS users,
       (SELECT count(*) FROM latest l WHERE l.source_file = a.source_file AND level = 'paid') AS paid_users
FROM added a
