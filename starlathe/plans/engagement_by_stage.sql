SELECT stage, count(*) AS posts, sum(retweet_count) AS reposts, sum(favorite_count) AS likes FROM (
  SELECT *, coalesce(nullif(doggo, 'None'), nullif(floofer, 'None'), nullif(pupper, 'None'), nullif(puppo, 'None')) AS stage
  FROM post_archive WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL)
WHERE stage IS NOT NULL GROUP BY 1
