-- Customer holding each inventory copy out on 2000-06-15.
SELECT l.l_partkey AS item_id, l.l_suppkey AS store_id, o.o_custkey AS customer_id, o.o_orderdate AS rented_at
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE CAST(o.o_orderdate AS DATE) <= DATE '2000-06-15'
  AND (l.l_shipdate IS NULL OR CAST(l.l_shipdate AS DATE) > DATE '2000-06-15')
QUALIFY row_number() OVER (PARTITION BY l.l_partkey, l.l_suppkey
                           ORDER BY o.o_orderdate DESC, o.o_custkey DESC NULLS LAST) = 1
