-- Ten titles with the most revenue.
WITH g AS (SELECT p_name AS group_value, sum(l_extendedprice) AS revenue FROM (SELECT l.*, o.*, c.*, n.*, p.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
   JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
   JOIN part p ON l.l_partkey = p.p_partkey) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, group_value) AS INTEGER) AS rank, group_value, revenue
FROM g QUALIFY rank <= 10
