-- Rejected plays with their first failing reason.
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       CASE WHEN NOT coalesce(regexp_full_match(userId, '[0-9]+'), false) THEN 'no_user'
            WHEN song IS NULL OR regexp_replace(song, '^\s+|\s+$', '', 'g') = '' THEN 'no_song'
            WHEN artist IS NULL OR regexp_replace(artist, '^\s+|\s+$', '', 'g') = '' THEN 'no_artist'
            WHEN length IS NULL OR NOT length > 0 THEN 'bad_length' END AS reason
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
            FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1) WHERE reason IS NOT NULL
