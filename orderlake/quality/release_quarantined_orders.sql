-- What becomes of each quarantined order once both feeds are applied.
WITH current_orders AS (
    SELECT * FROM src_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'D'
),
known AS (
    SELECT false AS is_retry, c_custkey AS o_custkey FROM src_customer
    UNION ALL
    SELECT true, c_custkey FROM src_customer WHERE c_custkey NOT IN (SELECT c_custkey FROM customer_feed)
    UNION ALL
    SELECT true, c_custkey FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, feed_id DESC) = 1 AND change_type <> 'D'
),
tested AS (
    SELECT is_retry, o_orderkey, o_custkey, o_totalprice,
           concat_ws(',',
               if(o_custkey IS NULL, 'null_customer', NULL),
               if(o_custkey IS NOT NULL AND known.o_custkey IS NULL, 'unknown_customer', NULL),
               if(o_totalprice IS NULL, 'null_price', NULL),
               if(l_orderkey IS NULL, 'no_lines', NULL)) AS reasons
    FROM (SELECT false AS is_retry, * FROM src_orders UNION ALL SELECT true, * FROM current_orders)
    LEFT JOIN known USING (is_retry, o_custkey)
    LEFT JOIN (SELECT DISTINCT l_orderkey FROM src_lineitem) ON l_orderkey = o_orderkey
)
SELECT earlier.o_orderkey AS order_key,
       CASE WHEN retried.reasons IS NULL THEN 'deleted' WHEN retried.reasons = '' THEN 'released' ELSE 'held' END
           AS status,
       retried.o_custkey AS customer_key, retried.o_totalprice AS totalprice,
       earlier.reasons AS old_reasons, nullif(retried.reasons, '') AS new_reasons
FROM tested AS earlier
LEFT JOIN tested AS retried ON retried.is_retry AND retried.o_orderkey = earlier.o_orderkey
WHERE NOT earlier.is_retry AND earlier.reasons <> ''
