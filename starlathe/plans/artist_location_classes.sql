-- Geocoding route per artist.
SELECT artist_id, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'coordinates'
                       WHEN location IS NOT NULL AND regexp_replace(location, '^\s+|\s+$', '', 'g') <> '' THEN 'name'
                       ELSE 'blank' END AS class
FROM (SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
   FROM song_records WHERE artist_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id) = 1)
