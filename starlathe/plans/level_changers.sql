-- Users seen on two or more tiers.
SELECT userId AS user_id, count(DISTINCT level) AS levels FROM listen_log
WHERE page = 'NextSong' AND userId <> '' GROUP BY userId HAVING count(DISTINCT level) >= 2
