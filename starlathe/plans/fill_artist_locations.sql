-- Blank song locations filled from the same artist's songs.
WITH s AS (SELECT DISTINCT ON (song_id) song_id, artist_id, artist_location FROM song_records),
     d AS (SELECT artist_id, arg_min(artist_location, song_id) AS fill FROM s
           WHERE artist_location IS NOT NULL AND regexp_replace(artist_location, '^\s+|\s+$', '', 'g') <> ''
           GROUP BY artist_id)
SELECT song_id, s.artist_id,
       CASE WHEN artist_location IS NULL OR regexp_replace(artist_location, '^\s+|\s+$', '', 'g') = ''
            THEN d.fill ELSE artist_location END AS location
FROM s LEFT JOIN d USING (artist_id)
