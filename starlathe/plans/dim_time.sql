-- Distinct play instants with calendar parts (ISO week, Monday = 1).
SELECT st AS start_time, hour(st) AS hour, day(st) AS day, week(st) AS week,
       month(st) AS month, year(st) AS year, isodow(st) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS st FROM listen_log WHERE page = 'NextSong')
