-- Revenue by year and brand for ECONOMY items from AMERICA suppliers.
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, p.p_brand AS brand, sum(l.l_extendedprice) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'ECONOMY' AND r.r_name = 'AMERICA' GROUP BY 1, 2
