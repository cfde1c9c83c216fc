WITH plays AS (SELECT DISTINCT sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong'),
     instants AS (SELECT DISTINCT ts FROM plays)
SELECT 'songs' AS table_name, 'year=' || year AS partition_name, count(*) AS row_count FROM (SELECT DISTINCT song_id, year FROM song_records) GROUP BY 2
UNION ALL SELECT 'artists', '', count(DISTINCT artist_id) FROM song_records
UNION ALL SELECT 'users', '', count(DISTINCT userId) FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
UNION ALL SELECT 'time', 'year=' || year(epoch_ms(ts)) || '/month=' || month(epoch_ms(ts)), count(*) FROM instants GROUP BY 2
UNION ALL SELECT 'songplays', 'year=' || year(epoch_ms(ts)) || '/month=' || month(epoch_ms(ts)), count(*) FROM plays GROUP BY 2
