-- Revenue by customer city, supplier city and year.
SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city, CAST(year(o.o_orderdate) AS INTEGER) AS year,
       sum(l.l_extendedprice) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE cn.n_name IN ('NATION_1', 'NATION_5') AND sn.n_name IN ('NATION_1', 'NATION_5')
  AND year(o.o_orderdate) BETWEEN 1995 AND 1997 GROUP BY 1, 2, 3
