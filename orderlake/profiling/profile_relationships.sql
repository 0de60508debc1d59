-- The most rows per shared key on each side of a join.
WITH figures(left_table, right_table, matched_keys, max_left_rows, max_right_rows) AS (
    SELECT 'src_orders', 'src_customer', count(*), max(m), max(n)
    FROM (SELECT o_custkey, count(*) AS m FROM src_orders GROUP BY ALL)
    JOIN (SELECT c_custkey, count(*) AS n FROM src_customer GROUP BY ALL) ON o_custkey = c_custkey
    UNION ALL
    SELECT 'src_customer', 'src_orders', count(*), max(m), max(n)
    FROM (SELECT c_custkey, count(*) AS m FROM src_customer GROUP BY ALL)
    JOIN (SELECT o_custkey, count(*) AS n FROM src_orders GROUP BY ALL) ON c_custkey = o_custkey
    UNION ALL
    SELECT 'src_orders', 'customer_feed', count(*), max(m), max(n)
    FROM (SELECT o_custkey, count(*) AS m FROM src_orders GROUP BY ALL)
    JOIN (SELECT c_custkey, count(*) AS n FROM customer_feed GROUP BY ALL) ON o_custkey = c_custkey
    UNION ALL
    SELECT 'src_orders', 'src_lineitem', count(*), max(m), max(n)
    FROM (SELECT o_orderkey, count(*) AS m FROM src_orders GROUP BY ALL)
    JOIN (SELECT l_orderkey, count(*) AS n FROM src_lineitem GROUP BY ALL) ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'src_customer', 'src_nation', count(*), max(m), max(n)
    FROM (SELECT c_nationkey, count(*) AS m FROM src_customer GROUP BY ALL)
    JOIN (SELECT n_nationkey, count(*) AS n FROM src_nation GROUP BY ALL) ON c_nationkey = n_nationkey
    UNION ALL
    SELECT 'src_lineitem', 'src_partsupp', count(*), max(m), max(n)
    FROM (SELECT l_partkey, l_suppkey, count(*) AS m FROM src_lineitem GROUP BY ALL)
    JOIN (SELECT ps_partkey, ps_suppkey, count(*) AS n FROM src_partsupp GROUP BY ALL)
        ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
)
SELECT *, CASE WHEN max_left_rows = 1 THEN if(max_right_rows = 1, '1:1', '1:N')
               WHEN max_left_rows > 1 THEN if(max_right_rows = 1, 'N:1', 'N:M') END AS relationship
FROM figures
