WITH searches AS (SELECT unnest(['long river', 'mar LO', 'Volume 5', 'line second']) AS search),
     titles AS (SELECT DISTINCT ON (review_id) review_id, product_id, product_title FROM product_reviews WHERE product_title IS NOT NULL)
SELECT search, review_id, product_id, product_title FROM searches JOIN titles
ON list_has_all(regexp_extract_all(lower(product_title), '[\p{L}\p{M}\p{Nd}]+'), regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+'))
