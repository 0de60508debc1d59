-- The null and orphan keys of each link between two tables.
WITH links(child_table, parent_table) AS (
    VALUES ('src_nation', 'src_region'),
           ('src_customer', 'src_nation'),
           ('src_orders', 'src_customer'),
           ('src_lineitem', 'src_orders'),
           ('src_lineitem', 'src_part'),
           ('src_lineitem', 'src_supplier'),
           ('src_lineitem', 'src_partsupp')
),
children(parent_table, key) AS (
    SELECT 'src_region', [n_regionkey] FROM src_nation
    UNION ALL SELECT 'src_nation', [c_nationkey] FROM src_customer
    UNION ALL SELECT 'src_customer', [o_custkey] FROM src_orders
    UNION ALL SELECT 'src_orders', [l_orderkey] FROM src_lineitem
    UNION ALL SELECT 'src_part', [l_partkey] FROM src_lineitem
    UNION ALL SELECT 'src_supplier', [l_suppkey] FROM src_lineitem
    UNION ALL SELECT 'src_partsupp', [l_partkey, l_suppkey] FROM src_lineitem
),
parents(parent_table, key) AS (
    SELECT 'src_region', [r_regionkey] FROM src_region
    UNION SELECT 'src_nation', [n_nationkey] FROM src_nation
    UNION SELECT 'src_customer', [c_custkey] FROM src_customer
    UNION SELECT 'src_orders', [o_orderkey] FROM src_orders
    UNION SELECT 'src_part', [p_partkey] FROM src_part
    UNION SELECT 'src_supplier', [s_suppkey] FROM src_supplier
    UNION SELECT 'src_partsupp', [ps_partkey, ps_suppkey] FROM src_partsupp
),
judged AS (
    SELECT parent_table, key, list_count(key) < len(key) AS has_null, NOT has_null AND parents.key IS NULL AS is_orphan
    FROM children LEFT JOIN parents USING (parent_table, key)
)
SELECT child_table, parent_table, count(key) AS child_rows, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT key) FILTER (is_orphan) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM links LEFT JOIN judged USING (parent_table)
GROUP BY child_table, parent_table
