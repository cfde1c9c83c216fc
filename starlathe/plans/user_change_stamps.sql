WITH files AS (SELECT DISTINCT source_file FROM listen_log),
     states AS (SELECT f.source_file, CAST(userId AS BIGINT) AS user_id,
                       max_by({'first_name': firstName, 'last_name': lastName, 'gender': gender, 'level': level}, (ts, sessionId, itemInSession)) AS u
                FROM files f JOIN listen_log p ON p.source_file <= f.source_file
                WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') GROUP BY 1, 2),
     steps AS (SELECT *, lag(u) OVER (PARTITION BY user_id ORDER BY source_file) AS before FROM states)
SELECT user_id, last(u ORDER BY source_file).first_name AS first_name, last(u ORDER BY source_file).last_name AS last_name,
       last(u ORDER BY source_file).gender AS gender, last(u ORDER BY source_file).level AS level,
       min(source_file) AS first_loaded_in, max(source_file) FILTER (u IS DISTINCT FROM before) AS last_changed_in
FROM steps GROUP BY 1
