-- Distinct play instants per hour.
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(DISTINCT ts) AS instants
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
