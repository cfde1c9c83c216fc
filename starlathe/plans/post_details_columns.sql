WITH parsed AS (SELECT post_id, CASE WHEN json_valid(details) THEN CAST(details AS JSON) END AS j FROM post_archive)
SELECT post_id, j->>'$.user.screen_name' AS author_name, CAST(j->>'$.user.followers_count' AS BIGINT) AS author_followers,
       j->>'$.user.location' AS author_location, CAST(j->>'$.user.verified' AS BOOLEAN) AS author_verified,
       coalesce(j->>'$.entities.hashtags[*].text', []) AS hashtags,
       CAST(coalesce(json_array_length(j, '$.extended_entities.media'), 0) AS INT) AS media_count,
       j->>'$.extended_entities.media[0].media_url' AS first_media_url, j->>'$.extended_entities.media[0].type' AS first_media_type
FROM parsed
