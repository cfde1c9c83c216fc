WITH voted AS (
  SELECT *, coalesce(p1_dog, false)::INT + coalesce(p2_dog, false)::INT + coalesce(p3_dog, false)::INT AS dog_votes,
         post_id IN (SELECT post_id FROM post_archive
                     WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL) AS in_archive
  FROM image_predictions),
counted AS (SELECT *, count(*) OVER (PARTITION BY jpg_url) AS copies FROM voted WHERE dog_votes > 0)
SELECT post_id, jpg_url,
       upper(replace(p1, '_', ' ')[1]) || lower(replace(p1, '_', ' ')[2:]) AS p1, p1_conf,
       upper(replace(p2, '_', ' ')[1]) || lower(replace(p2, '_', ' ')[2:]) AS p2, p2_conf,
       upper(replace(p3, '_', ' ')[1]) || lower(replace(p3, '_', ' ')[2:]) AS p3, p3_conf, dog_votes, in_archive
FROM counted WHERE in_archive OR copies = 1
