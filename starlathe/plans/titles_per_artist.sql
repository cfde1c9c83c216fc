-- Each artist's distinct titles joined with ', '.
SELECT artist_id, string_agg(DISTINCT title, ', ' ORDER BY title) AS titles,
       count(DISTINCT title) AS n_titles
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
