-- Title and artist pairs by side.
WITH c AS (SELECT DISTINCT title, artist_name AS artist FROM song_records),
     p AS (SELECT song AS title, artist, count(*) AS plays FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1)
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.title, p.title) AS title, coalesce(c.artist, p.artist) AS artist,
       CASE WHEN c.title IS NOT NULL AND p.title IS NOT NULL THEN 'both'
            WHEN c.title IS NOT NULL THEN 'catalog_only' ELSE 'plays_only' END AS side,
       coalesce(p.plays, 0) AS plays
FROM c FULL JOIN p ON c.title = p.title AND c.artist = p.artist
