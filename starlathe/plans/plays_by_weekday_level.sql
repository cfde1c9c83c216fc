-- Plays per weekday and tier.
SELECT CAST(isodow(epoch_ms(ts)) AS INTEGER) AS weekday,
       count(*) FILTER (WHERE level = 'free') AS free, count(*) FILTER (WHERE level = 'paid') AS paid
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) GROUP BY 1
