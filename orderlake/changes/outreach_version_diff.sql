-- The customers whose means the order feed adds, removes or changes.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
current_orders AS (
    SELECT * FROM src_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'D'
),
old AS (
    SELECT o_custkey, true AS in_old, avg(o_totalprice) AS old_value, avg(item_count) AS old_items
    FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey GROUP BY o_custkey
),
new AS (
    SELECT o_custkey, true AS in_new, avg(o_totalprice) AS new_value, avg(item_count) AS new_items
    FROM current_orders LEFT JOIN items ON l_orderkey = o_orderkey GROUP BY o_custkey
)
SELECT coalesce(old.o_custkey, new.o_custkey) AS customer_key,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS status,
       old_value, new_value, old_items, new_items
FROM old FULL JOIN new ON old.o_custkey IS NOT DISTINCT FROM new.o_custkey
WHERE status <> 'changed'
   OR abs(old_value - new_value) > 0.000001 OR (old_value IS NULL) <> (new_value IS NULL)
   OR abs(old_items - new_items) > 0.000001 OR (old_items IS NULL) <> (new_items IS NULL)
