-- How well each candidate key identifies a row.
WITH figures(subject, all_rows, key_count, most_rows) AS (
    SELECT 'src_orders(o_orderkey)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM src_orders GROUP BY o_orderkey)
    UNION ALL
    SELECT 'src_orders(o_custkey,o_orderdate)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM src_orders GROUP BY o_custkey, o_orderdate)
    UNION ALL
    SELECT 'src_lineitem(l_orderkey)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM src_lineitem GROUP BY l_orderkey)
    UNION ALL
    SELECT 'src_lineitem(l_orderkey,l_linenumber)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM src_lineitem GROUP BY l_orderkey, l_linenumber)
    UNION ALL
    SELECT 'src_partsupp(ps_partkey,ps_suppkey)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM src_partsupp GROUP BY ps_partkey, ps_suppkey)
    UNION ALL
    SELECT 'order_feed(o_orderkey,changed_at)', sum(n), count(*), max(n)
    FROM (SELECT count(*) AS n FROM order_feed GROUP BY o_orderkey, changed_at)
)
SELECT subject, coalesce(all_rows, 0)::BIGINT AS row_count, key_count, coalesce(most_rows, 0) AS max_rows_per_key,
       key_count = row_count AS is_grain
FROM figures
