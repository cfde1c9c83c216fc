-- Dice on ratings, cities and days.
SELECT CAST(day(o_orderdate) AS INTEGER) AS day, p_brand AS rating, n_name AS city, sum(l_extendedprice) AS revenue
FROM (SELECT l.*, o.*, c.*, n.*, p.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
   JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
   JOIN part p ON l.l_partkey = p.p_partkey) WHERE p_brand IN ('Brand#1', 'Brand#2') AND n_name IN ('NATION_1', 'NATION_2', 'NATION_3')
  AND day(o_orderdate) IN (1, 15, 30) GROUP BY 1, 2, 3
