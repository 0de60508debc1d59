-- What erasing the closed accounts takes from each personal field of each dataset, and what it leaves.
WITH closed AS (
    SELECT c_custkey, true AS is_closed FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, feed_id DESC) = 1 AND change_type = 'D'
),
stored AS (
    SELECT 'bronze_customer' AS dataset, c_custkey, c_name, c_address, c_phone, c_comment FROM src_customer
    UNION ALL
    SELECT 'dim_customer', c_custkey, c_name, c_address, c_phone, c_comment FROM src_customer
    UNION ALL
    SELECT 'bronze_customer_feed', c_custkey, c_name, c_address, c_phone, c_comment FROM customer_feed
    UNION ALL
    SELECT 'wide_orders', o_custkey, c_name, c_address, c_phone, c_comment
    FROM src_orders LEFT JOIN src_customer ON c_custkey = o_custkey
    UNION ALL
    SELECT DISTINCT 'customer_outreach_metrics', o_custkey, c_name, NULL, NULL, NULL
    FROM src_orders LEFT JOIN src_customer ON c_custkey = o_custkey
),
fields AS (
    SELECT dataset, unnest(['name', 'address', 'phone', 'comment']) AS field
    FROM unnest(['bronze_customer', 'dim_customer', 'bronze_customer_feed', 'wide_orders']) AS datasets(dataset)
    UNION ALL
    SELECT 'customer_outreach_metrics', 'name'
),
cells AS (
    SELECT fields.*, stored.dataset AS stored_in, is_closed,
           CASE field WHEN 'name' THEN c_name WHEN 'address' THEN c_address WHEN 'phone' THEN c_phone ELSE c_comment END
               AS value
    FROM fields LEFT JOIN stored ON stored.dataset = fields.dataset LEFT JOIN closed USING (c_custkey)
)
SELECT dataset, field, count(stored_in) AS row_count, count(is_closed) AS matched_rows,
       count(value) FILTER (is_closed) AS erased_values, count(value) FILTER (is_closed IS NULL) AS remaining_values
FROM cells
GROUP BY dataset, field
