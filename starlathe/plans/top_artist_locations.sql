-- Three artist locations with the most songs.
WITH s AS (SELECT song_id, any_value(artist_id) AS artist_id FROM song_records GROUP BY song_id),
     c AS (SELECT a.location, count(*) AS songs FROM s JOIN (SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
   FROM song_records WHERE artist_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id) = 1) a USING (artist_id)
           WHERE a.location IS NOT NULL AND trim(a.location, ' 	
') <> '' GROUP BY a.location)
SELECT CAST(row_number() OVER (ORDER BY songs DESC, location) AS INTEGER) AS rank, location, songs
FROM c QUALIFY rank <= 3
