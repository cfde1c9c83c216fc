-- User-tier records per level(gender).
SELECT level || '(' || gender || ')' AS label, count(*) AS users
FROM (SELECT DISTINCT userId, level, gender FROM listen_log WHERE page = 'NextSong' AND userId <> '')
GROUP BY 1
