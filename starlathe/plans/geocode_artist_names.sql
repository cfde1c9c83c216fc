-- Artists whose location names a gazetteer place.
WITH g AS (SELECT lower(regexp_replace(regexp_replace(place_name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS k,
                  arg_min(place_id, place_id) AS place_id FROM gazetteer GROUP BY 1),
     a AS (SELECT artist_id, lower(regexp_replace(regexp_replace(location, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS k
           FROM (SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
   FROM song_records WHERE artist_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id) = 1) WHERE location IS NOT NULL)
SELECT a.artist_id, z.place_id, z.latitude, z.longitude, z.county, z.city, z.state, z.country
FROM a JOIN g USING (k) JOIN gazetteer z ON z.place_id = g.place_id WHERE a.k <> ''
