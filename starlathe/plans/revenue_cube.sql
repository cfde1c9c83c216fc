-- Revenue for every subset of title, store and month.
WITH s AS (SELECT p.p_name AS title, l.l_suppkey AS store, CAST(month(o.o_orderdate) AS INTEGER) AS month, l.l_extendedprice
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey)
SELECT CAST(grouping(title, store, month) AS INTEGER) AS grouping_id, title, store, month, sum(l_extendedprice) AS revenue
FROM s GROUP BY CUBE (title, store, month)
