SELECT DISTINCT review_id, customer_id, review_date, review_rating, product_id, product_title
FROM product_reviews
WHERE customer_id = 'A1RIVERREADER1' AND contains(product_title, 'River')
  AND review_date BETWEEN DATE '1998-01-01' AND DATE '1998-12-31'
