-- The orders after all changes.
WITH current_orders AS (
    SELECT * FROM src_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'D'
)
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS orderstatus, o_totalprice AS totalprice,
       o_orderdate AS orderdate, o_orderpriority AS orderpriority, o_clerk AS clerk,
       o_shippriority AS shippriority, o_comment AS comment
FROM current_orders
