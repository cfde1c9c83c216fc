-- Play fact with looked-up ids and consecutive play ids.
SELECT row_number() OVER (ORDER BY epoch_ms(ts), sessionId, itemInSession) AS songplay_id,
       epoch_ms(ts) AS start_time, NULLIF(userId, '') AS user_id, level, song_id, artist_id,
       sessionId AS session_id, itemInSession AS item_in_session, location, userAgent AS user_agent
FROM (SELECT p.*, s.song_id, sr.artist_id
   FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) p
   LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id
            FROM song_records GROUP BY ALL) s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
   LEFT JOIN (SELECT DISTINCT song_id, artist_id FROM song_records) sr ON sr.song_id = s.song_id)
