SELECT song_id, artist_location,
       CASE rule WHEN 7 THEN 'Rossville, Tennessee' WHEN 6 THEN 'Copenhagen, Denmark' WHEN 4 THEN 'France'
                 WHEN 5 THEN '' WHEN 3 THEN '' WHEN 2 THEN '' WHEN 1 THEN '' ELSE artist_location END AS location, rule
FROM (SELECT *, CASE WHEN contains(artist_location, 'Rossville, Tennessee') THEN 7 WHEN contains(artist_location, 'slightly') THEN 6
                     WHEN contains(artist_location, 'born') THEN 5 WHEN contains(artist_location, 'Superdupont') THEN 4
                     WHEN contains(artist_location, 'DA BEAN') THEN 3 WHEN contains(artist_location, 'http') THEN 2
                     WHEN contains(artist_location, 'href') THEN 1 END AS rule
      FROM (SELECT DISTINCT ON (song_id) song_id, artist_location FROM song_records))
