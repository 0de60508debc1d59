-- The product pairs that share at least three orders.
WITH members AS (SELECT DISTINCT l_orderkey, l_partkey FROM src_lineitem WHERE l_partkey IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY l_partkey) AS baskets FROM members)
SELECT a.l_partkey AS partkey_a, b.l_partkey AS partkey_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pair_orders * (SELECT count(DISTINCT l_orderkey) FROM members) / (orders_a * orders_b) AS lift
FROM counted AS a JOIN counted AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY partkey_a, partkey_b, orders_a, orders_b
HAVING pair_orders >= 3
