-- The lines shipped within 30 days of their order.
SELECT o_orderkey AS order_key, l_linenumber AS linenumber, o_custkey AS customer_key, o_orderdate AS orderdate,
       l_shipdate AS shipdate, (l_shipdate - o_orderdate)::INTEGER AS days_to_ship
FROM src_orders JOIN src_lineitem ON l_orderkey = o_orderkey
WHERE days_to_ship BETWEEN 0 AND 30
