-- Every order with its numbered lines and all its lines.
WITH items AS (
    SELECT l_orderkey, count(l_linenumber) AS num_lineitems, count(*) AS item_count FROM src_lineitem GROUP BY ALL
)
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_totalprice AS totalprice, num_lineitems, item_count
FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey
