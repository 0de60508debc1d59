-- The outreach metrics of the second order system, without prices that are not finite.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM lineitem GROUP BY ALL),
priced AS (SELECT * REPLACE (if(isfinite(o_totalprice), o_totalprice, NULL) AS o_totalprice) FROM orders)
SELECT o_custkey AS customer_key, c_name AS customer_name,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order
FROM priced
LEFT JOIN items ON l_orderkey = o_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
