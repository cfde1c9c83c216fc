-- Song dimension: one row per song id.
SELECT song_id, any_value(title) AS title, any_value(artist_id) AS artist_id,
       any_value(year) AS year, any_value(duration) AS duration
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
