WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log WHERE userId <> '')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT userId) AS total_users,
       count(DISTINCT userId) FILTER (page = 'NextSong') AS active_users,
       count(DISTINCT userId) FILTER (level = 'paid') AS paid_users,
       count(DISTINCT userId) FILTER (level = 'free') AS free_users,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listening_seconds,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) / nullif(count(DISTINCT userId) FILTER (page = 'NextSong'), 0) AS seconds_per_user,
       count(*) FILTER (page = 'Roll Advert') AS adverts
FROM e GROUP BY 1
