SELECT item_key, count(*) FILTER (NOT is_out) AS in_stock, count(*) FILTER (is_out) AS not_in_stock
FROM (SELECT l_partkey AS item_key, l_suppkey,
             bool_or(coalesce(CAST(o_orderdate AS DATE) <= DATE '2000-06-15' AND (l_shipdate IS NULL OR CAST(l_shipdate AS DATE) > DATE '2000-06-15'), false)) AS is_out
      FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
