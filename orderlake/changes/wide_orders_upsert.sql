-- The wide orders, rebuilt after all changes.
WITH current_orders AS (
    SELECT * FROM src_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'D'
),
current_customers AS (
    SELECT * FROM src_customer WHERE c_custkey NOT IN (SELECT c_custkey FROM customer_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, feed_id DESC) = 1 AND change_type <> 'D'
)
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_totalprice AS totalprice, o_orderdate AS orderdate,
       c_name AS name, c_mktsegment AS mktsegment, n_name AS nation_name, r_name AS region_name
FROM current_orders
LEFT JOIN current_customers ON c_custkey = o_custkey
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
