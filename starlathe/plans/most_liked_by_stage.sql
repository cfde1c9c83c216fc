SELECT post_id, stage, text, likes, reposts FROM (
  SELECT *, rank() OVER (PARTITION BY stage ORDER BY likes DESC) AS place FROM (
    SELECT post_id, text, favorite_count AS likes, retweet_count AS reposts,
           coalesce(nullif(doggo, 'None'), nullif(floofer, 'None'), nullif(pupper, 'None'), nullif(puppo, 'None')) AS stage
    FROM post_archive WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL AND favorite_count IS NOT NULL))
WHERE place = 1
