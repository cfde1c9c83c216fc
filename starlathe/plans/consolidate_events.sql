-- Consolidated event list.
SELECT DISTINCT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, sessionId AS session_id, song,
       userId AS user_id, epoch_ms(ts) AS start_time
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
