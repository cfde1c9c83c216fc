SELECT product_title, avg(review_rating) AS average_rating
FROM (SELECT DISTINCT review_id, product_title, review_rating FROM product_reviews
      WHERE review_date BETWEEN DATE '1995-01-01' AND DATE '1998-12-31')
GROUP BY product_title
