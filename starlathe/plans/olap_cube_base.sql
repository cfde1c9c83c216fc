-- Twenty largest day, rating and city cells.
WITH g AS (SELECT CAST(day(o_orderdate) AS INTEGER) AS day, p_brand AS rating, n_name AS city, sum(l_extendedprice) AS revenue
           FROM (SELECT l.*, o.*, c.*, n.*, p.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
   JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
   JOIN part p ON l.l_partkey = p.p_partkey) GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, rating, city) AS INTEGER) AS rank, day, rating, city, revenue
FROM g QUALIFY rank <= 20
