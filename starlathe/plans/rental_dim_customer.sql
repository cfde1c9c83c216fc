SELECT c_custkey AS customer_key, c_custkey AS customer_id, c_name AS name, n_name AS city, r_name AS country,
       DATE '2000-06-15' AS start_date, DATE '2000-06-15' AS end_date
FROM customer JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
