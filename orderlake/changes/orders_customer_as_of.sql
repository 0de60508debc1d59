-- Each order change with its customer's state at that moment.
WITH states AS (
    SELECT c_custkey, NULL::TIMESTAMP AS since, true AS is_live, c_name, c_nationkey, c_mktsegment FROM src_customer
    UNION ALL
    SELECT c_custkey, changed_at, change_type <> 'D', c_name, c_nationkey, c_mktsegment FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY feed_id DESC) = 1
)
SELECT feed_id, o_orderkey AS order_key, o_custkey AS customer_key, changed_at,
       if(is_live, c_name, NULL) AS name, if(is_live, c_nationkey, NULL) AS nationkey,
       if(is_live, c_mktsegment, NULL) AS mktsegment, coalesce(is_live, false) AS customer_found
FROM order_feed
LEFT JOIN states ON c_custkey = o_custkey AND coalesce(since, TIMESTAMP '-infinity') <= changed_at
WHERE change_type <> 'D'
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY since DESC NULLS LAST) = 1
