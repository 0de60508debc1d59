-- The outreach mart after all changes, with each distinct valid exported line counted too.
WITH exported AS (
    SELECT list_transform(string_split(raw_line, '|'), lambda field: nullif(field, '')) AS f
    FROM (SELECT DISTINCT raw_line FROM line_export)
),
lines AS (
    SELECT l_orderkey, l_linenumber FROM src_lineitem
    UNION ALL
    SELECT try_cast(f[1] AS BIGINT), try_cast(f[4] AS INTEGER) FROM exported
    WHERE len(f) = 16 AND f[1] IS NOT NULL AND list_bool_and(list_transform(f, lambda field, i: field IS NULL OR CASE
        WHEN i <= 3 THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN i = 4 THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN i <= 8 THEN regexp_full_match(field, '-?[0-9]+(\.[0-9][0-9]?)?')
            AND try_cast(field AS DECIMAL(15, 2)) IS NOT NULL
        WHEN i BETWEEN 11 AND 13 THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field > '0001'
            AND try_cast(field AS DATE) IS NOT NULL
        ELSE true END))
),
items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM lines GROUP BY ALL),
current_orders AS (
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
SELECT o_custkey AS customer_key, c_name AS customer_name,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order
FROM current_orders
LEFT JOIN items ON l_orderkey = o_orderkey
LEFT JOIN current_customers ON c_custkey = o_custkey
GROUP BY ALL
