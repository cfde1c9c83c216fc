-- Roll-up from city to country.
SELECT CAST(day(o_orderdate) AS INTEGER) AS day, p_brand AS rating, r.r_name AS country, sum(l_extendedprice) AS revenue
FROM (SELECT l.*, o.*, c.*, n.*, p.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
   JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
   JOIN part p ON l.l_partkey = p.p_partkey) s JOIN region r ON s.n_regionkey = r.r_regionkey GROUP BY 1, 2, 3
