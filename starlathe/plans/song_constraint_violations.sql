-- Song rule violations.
SELECT 'song_id_not_null' AS rule, count(*) FILTER (WHERE song_id IS NULL) AS violations FROM song_records
UNION ALL SELECT 'artist_id_not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL SELECT 'duration_positive', count(*) FILTER (WHERE duration IS NULL OR NOT duration > 0) FROM song_records
UNION ALL SELECT 'year_range', count(*) FILTER (WHERE year <> 0 AND year NOT BETWEEN 1900 AND 2030) FROM song_records
UNION ALL SELECT 'song_id_unique', count(*) FROM (SELECT song_id FROM (SELECT DISTINCT * FROM song_records)
                                                  WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) >= 2)
