-- The customer dimension after all changes.
WITH current_customers AS (
    SELECT * FROM src_customer WHERE c_custkey NOT IN (SELECT c_custkey FROM customer_feed)
    UNION ALL
    SELECT * EXCLUDE (feed_id, change_type, changed_at, landed_at) FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, feed_id DESC) = 1 AND change_type <> 'D'
)
SELECT c_custkey AS customer_key,
       c_name AS name, c_address AS address, c_nationkey AS nationkey, c_phone AS phone, c_acctbal AS acctbal,
       c_mktsegment AS mktsegment, c_comment AS comment, n_name AS nation_name, n_regionkey AS regionkey,
       n_comment AS nation_comment, r_name AS region_name, r_comment AS region_comment
FROM current_customers
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
