-- Discount revenue per order date through the item join.
SELECT CAST(o.o_orderdate AS DATE) AS order_date, sum(l.l_extendedprice * l.l_discount) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey GROUP BY 1
