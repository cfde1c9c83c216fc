-- Revenue per store labelled with its city.
SELECT s.s_suppkey AS store_id, s.s_name || ' (' || n.n_name || ')' AS label, sum(l.l_extendedprice) AS revenue
FROM lineitem l JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
GROUP BY 1, 2
