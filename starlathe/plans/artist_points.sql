-- Artists with a known latitude.
SELECT artist_id, name, latitude, longitude FROM (SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
   FROM song_records WHERE artist_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id) = 1) WHERE latitude IS NOT NULL
