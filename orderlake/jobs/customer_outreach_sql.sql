-- The outreach metrics over known customers and orders with lines.
WITH items AS (SELECT l_orderkey, count(*) AS item_count FROM src_lineitem GROUP BY ALL)
SELECT o_custkey AS customer_key, c_name AS customer_name,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order
FROM src_orders
JOIN items ON l_orderkey = o_orderkey
JOIN src_customer ON c_custkey = o_custkey
GROUP BY ALL
