-- Per store, its items as "category: titles" lists.
WITH pc AS (SELECT DISTINCT l.l_suppkey, p.p_type, p.p_name
            FROM (SELECT DISTINCT l_suppkey, l_partkey FROM lineitem) l JOIN part p ON l.l_partkey = p.p_partkey),
     cat AS (SELECT l_suppkey, coalesce(p_type, '') || ': ' || string_agg(p_name, ', ' ORDER BY p_name) AS entry
             FROM pc GROUP BY l_suppkey, p_type),
     lists AS (SELECT l_suppkey, string_agg(entry, '; ' ORDER BY entry) AS film_info FROM cat GROUP BY l_suppkey)
SELECT s.s_suppkey AS actor_id, s.s_name AS name, lists.film_info
FROM supplier s LEFT JOIN lists ON s.s_suppkey = lists.l_suppkey
