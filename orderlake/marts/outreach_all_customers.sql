-- The outreach metrics of every customer, with or without orders.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL)
SELECT c_custkey AS customer_key, c_name AS customer_name, count(o_orderkey) AS order_count,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order
FROM src_customer
LEFT JOIN src_orders ON o_custkey = c_custkey
LEFT JOIN items ON l_orderkey = o_orderkey
GROUP BY ALL
