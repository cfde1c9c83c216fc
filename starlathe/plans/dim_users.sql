-- Users with the tier of their latest play.
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                        firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                        gender DESC NULLS LAST, level DESC NULLS LAST) = 1
