WITH originals AS (SELECT post_id FROM post_archive WHERE in_reply_to_status_id IS NULL AND retweeted_status_id IS NULL),
shown AS (SELECT *, post_id IN (FROM originals) AS known, count(*) OVER (PARTITION BY jpg_url) AS copies
          FROM image_predictions WHERE p1_dog OR p2_dog OR p3_dog),
labels AS (SELECT upper(replace(p1, '_', ' ')[1]) || lower(replace(p1, '_', ' ')[2:]) AS label
           FROM originals JOIN shown USING (post_id) WHERE known OR copies = 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, label) AS rank, label AS value, count(*) AS posts
FROM labels WHERE label IS NOT NULL GROUP BY label ORDER BY rank LIMIT 25
