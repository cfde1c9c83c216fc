-- Discount revenue of 1997 small-quantity, low-discount lines.
SELECT sum(l.l_extendedprice * l.l_discount) AS revenue FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE year(o.o_orderdate) = 1997 AND round(l.l_discount * 100) BETWEEN 1 AND 3 AND l.l_quantity < 24
