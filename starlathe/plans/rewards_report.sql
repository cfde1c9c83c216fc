-- Customers above both thresholds in March 2000.
SELECT c.c_custkey, c.c_name, count(*) AS orders, sum(o.o_totalprice) AS amount
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
WHERE CAST(o.o_orderdate AS DATE) >= DATE '2000-03-01' AND CAST(o.o_orderdate AS DATE) < DATE '2000-04-01'
GROUP BY 1, 2 HAVING count(*) > 7 AND sum(o.o_totalprice) > 20
