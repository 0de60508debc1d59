-- The rows that each step of a publishing run takes, gives and flags, by counting every step anew.
WITH clean AS (SELECT * FROM src_orders WHERE o_custkey IS NOT NULL),
steps(step, rows_in, rows_out, flagged_rows) AS (
    SELECT 'dim_customer', count(*), count(*), count(*) - count(r_regionkey)
    FROM src_customer
    LEFT JOIN src_nation ON n_nationkey = c_nationkey LEFT JOIN src_region ON r_regionkey = n_regionkey
    UNION ALL
    SELECT 'clean_orders', count(*), count(o_custkey), count(*) - count(o_custkey) FROM src_orders
    UNION ALL
    SELECT 'wide_orders', count(*), count(*), count(*) - count(c_custkey)
    FROM clean LEFT JOIN src_customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'order_lineitem_metrics', count(*), count(DISTINCT l_orderkey), count(*) - count(l_linenumber)
    FROM src_lineitem
    UNION ALL
    SELECT 'orders_with_item_counts', count(*), count(*), count(*) - count(l_orderkey)
    FROM clean LEFT JOIN (SELECT DISTINCT l_orderkey FROM src_lineitem) ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'customer_outreach_metrics', count(*), count(DISTINCT o_custkey), count(*) - count(o_totalprice) FROM clean
)
SELECT '2024-07-01-00-00' AS run_id, * FROM steps
