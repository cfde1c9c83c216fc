WITH words AS (
  SELECT post_id, list_filter(regexp_split_to_array(replace(replace(lower(text), '''', ''), '.', ''), '\s+'),
    lambda w: w IN ('he', 'him', 'hes', 'handsome', 'boy', 'his', 'himself', 'male', 'father',
               'she', 'shes', 'cute', 'girl', 'her', 'herself', 'female', 'mother'))[1] AS word
  FROM post_archive),
shown AS (
  SELECT *, post_id IN (SELECT post_id FROM post_archive WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL) AS known,
         count(*) OVER (PARTITION BY jpg_url) AS copies
  FROM image_predictions WHERE p1_dog OR p2_dog OR p3_dog)
SELECT a.post_id, try_strptime(a.timestamp, '%Y-%m-%d %H:%M:%S +0000') AS posted_at,
       regexp_replace(source, '<[^<]+?>', '', 'g') AS client, nullif(name, 'None') AS name,
       coalesce(nullif(doggo, 'None'), nullif(floofer, 'None'), nullif(pupper, 'None'), nullif(puppo, 'None')) AS stage,
       CASE WHEN word IN ('he', 'him', 'hes', 'handsome', 'boy', 'his', 'himself', 'male', 'father') THEN 'Male'
            WHEN word IS NOT NULL THEN 'Female' END AS gender,
       upper(replace(p1, '_', ' ')[1]) || lower(replace(p1, '_', ' ')[2:]) AS label,
       retweet_count AS reposts, favorite_count AS likes
FROM post_archive a LEFT JOIN words w ON w.post_id = a.post_id
LEFT JOIN shown s ON s.post_id = a.post_id AND (known OR copies = 1)
WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL
