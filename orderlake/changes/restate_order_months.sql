-- The months whose order count or total the feed changes.
WITH current_orders AS (
    SELECT * FROM src_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'D'
),
both_versions AS (SELECT *, true AS is_old FROM src_orders UNION ALL SELECT *, false FROM current_orders)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month,
       count(*) FILTER (is_old) AS old_orders, count(*) FILTER (NOT is_old) AS new_orders,
       coalesce(sum(o_totalprice) FILTER (is_old), 0)::DECIMAL(25, 2) AS old_total,
       coalesce(sum(o_totalprice) FILTER (NOT is_old), 0)::DECIMAL(25, 2) AS new_total
FROM both_versions
GROUP BY ALL
HAVING old_orders <> new_orders OR old_total <> new_total
