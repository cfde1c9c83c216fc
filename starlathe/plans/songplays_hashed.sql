-- Hashed-key play fact, start time cut to whole seconds.
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(to_timestamp(floor(p.ts / 1000)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       CAST(to_timestamp(floor(p.ts / 1000)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) p
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM song_records) s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
