-- Ten customer nations with the most customers.
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, district) AS INTEGER) AS rank, district, addresses
FROM (SELECT n.n_name AS district, count(*) AS addresses FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY 1)
QUALIFY rank <= 10
