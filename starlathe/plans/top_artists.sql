-- Ten most played catalogue artists.
WITH c AS (SELECT artist_id, count(*) AS plays FROM (SELECT p.*, s.song_id, sr.artist_id
   FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) p
   LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id
            FROM song_records GROUP BY ALL) s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
   LEFT JOIN (SELECT DISTINCT song_id, artist_id FROM song_records) sr ON sr.song_id = s.song_id) WHERE artist_id IS NOT NULL GROUP BY artist_id),
     t AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM c QUALIFY rank <= 10)
SELECT CAST(t.rank AS INTEGER) AS rank, t.artist_id, a.name, t.plays
FROM t LEFT JOIN (SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
   FROM song_records WHERE artist_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id) = 1) a USING (artist_id)
