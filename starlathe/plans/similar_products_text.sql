SELECT review_id,
       '{' || list_aggregate(list_transform(similar_product_ids, lambda x: CASE WHEN x IS NULL THEN 'NULL'
           WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[,{}"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
           ELSE x END), 'string_agg', ',') || '}' AS similar_text, similar_product_ids AS read_back
FROM (SELECT DISTINCT ON (review_id) * FROM product_reviews) WHERE len(similar_product_ids) > 0
UNION ALL
SELECT review_id, CASE WHEN similar_product_ids IS NOT NULL THEN '{}' END, similar_product_ids
FROM (SELECT DISTINCT ON (review_id) * FROM product_reviews) WHERE similar_product_ids IS NULL OR len(similar_product_ids) = 0
