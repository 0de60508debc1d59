-- The versions of each customer.
WITH states AS (
    SELECT c_custkey, NULL::TIMESTAMP AS since, true AS is_live, c_name, c_nationkey, c_mktsegment FROM src_customer
    UNION ALL
    SELECT c_custkey, changed_at, change_type <> 'D', c_name, c_nationkey, c_mktsegment FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY feed_id DESC) = 1
),
turning_points AS (
    FROM states
    WINDOW timeline AS (PARTITION BY c_custkey ORDER BY since NULLS FIRST)
    QUALIFY NOT is_live
         OR row(is_live, c_name, c_nationkey, c_mktsegment)
            IS DISTINCT FROM lag(row(is_live, c_name, c_nationkey, c_mktsegment)) OVER timeline
)
SELECT c_custkey AS customer_key, (count(*) FILTER (is_live) OVER timeline)::INTEGER AS version_number,
       c_name AS name, c_nationkey AS nationkey, c_mktsegment AS mktsegment,
       since AS valid_from, lead(since) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM turning_points
WINDOW timeline AS (PARTITION BY c_custkey ORDER BY since NULLS FIRST)
QUALIFY is_live
