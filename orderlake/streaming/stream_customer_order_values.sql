-- The order values of each customer over the orders that the feed leaves alive.
SELECT o_custkey AS customer_key, count(*) AS order_count, min(o_totalprice) AS min_order_value,
       max(o_totalprice) AS max_order_value, avg(o_totalprice) AS avg_order_value
FROM (FROM order_feed QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1)
WHERE change_type <> 'D'
GROUP BY ALL
