-- Inventory copies with their stock state on 2000-06-15.
WITH inv AS (SELECT DISTINCT l_partkey AS item_id, l_suppkey AS store_id FROM lineitem),
     out_ AS (SELECT DISTINCT l.l_partkey AS item_id, l.l_suppkey AS store_id
              FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
              WHERE CAST(o.o_orderdate AS DATE) <= DATE '2000-06-15'
                AND (l.l_shipdate IS NULL OR CAST(l.l_shipdate AS DATE) > DATE '2000-06-15'))
SELECT inv.item_id, inv.store_id, out_.item_id IS NULL AS in_stock
FROM inv LEFT JOIN out_ USING (item_id, store_id)
