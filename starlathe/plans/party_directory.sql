-- Customer directory with city, country and account note.
SELECT c.c_custkey AS id, c.c_name AS name, n.n_name AS city, r.r_name AS country,
       CASE WHEN c.c_acctbal >= 0 THEN 'active' WHEN c.c_acctbal < 0 THEN 'in debt' ELSE 'in debt' END AS notes
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
