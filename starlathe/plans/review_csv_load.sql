SELECT DISTINCT review_id, nullif(customer_id, ''), review_date, review_rating, review_votes, review_helpful_votes,
       nullif(product_id, ''), nullif(product_title, ''), product_sales_rank, nullif(product_group, ''),
       nullif(product_category, ''), nullif(product_subcategory, ''), similar_product_ids
FROM product_reviews
