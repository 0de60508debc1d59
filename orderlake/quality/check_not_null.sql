-- The nulls in the columns that the mart depends on.
WITH wide AS (
    FROM src_orders
    LEFT JOIN src_customer ON c_custkey = o_custkey
    LEFT JOIN src_nation ON n_nationkey = c_nationkey
    LEFT JOIN src_region ON r_regionkey = n_regionkey
),
counted AS (
    SELECT 'wide_orders.customer_key' AS subject, count(*) AS missing FROM wide WHERE o_custkey IS NULL
    UNION ALL SELECT 'wide_orders.totalprice', count(*) FROM wide WHERE o_totalprice IS NULL
    UNION ALL SELECT 'wide_orders.name', count(*) FROM wide WHERE c_name IS NULL
    UNION ALL SELECT 'wide_orders.region_name', count(*) FROM wide WHERE r_name IS NULL
    UNION ALL SELECT 'fct_lineitem.order_key', count(*) FROM src_lineitem WHERE l_orderkey IS NULL
    UNION ALL SELECT 'fct_lineitem.linenumber', count(*) FROM src_lineitem WHERE l_linenumber IS NULL
)
SELECT 'not_null' AS check_name, subject, missing::DOUBLE AS observed, 0::DOUBLE AS threshold, missing = 0 AS passed
FROM counted
