-- Revenue per title, city and month.
SELECT p_name AS title, n_name AS city, CAST(month(o_orderdate) AS INTEGER) AS month, sum(l_extendedprice) AS revenue
FROM (SELECT l.*, o.*, c.*, n.*, p.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
   JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
   JOIN part p ON l.l_partkey = p.p_partkey) GROUP BY 1, 2, 3
