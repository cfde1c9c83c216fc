-- Five days with the most plays.
WITH c AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, day) AS INTEGER) AS rank, day, plays
FROM c QUALIFY rank <= 5
