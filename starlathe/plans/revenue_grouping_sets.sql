-- Revenue by total, month, country and both.
WITH s AS (SELECT CAST(month(o.o_orderdate) AS INTEGER) AS month, r.r_name AS country, l.l_extendedprice
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
           JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT 'total' AS set_name, CAST(NULL AS INTEGER) AS month, CAST(NULL AS VARCHAR) AS country, sum(l_extendedprice) AS revenue FROM s
UNION ALL SELECT 'month', month, NULL, sum(l_extendedprice) FROM s GROUP BY month
UNION ALL SELECT 'country', NULL, country, sum(l_extendedprice) FROM s GROUP BY country
UNION ALL SELECT 'month_country', month, country, sum(l_extendedprice) FROM s GROUP BY month, country
