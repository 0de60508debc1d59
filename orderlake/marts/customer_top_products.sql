-- The three products on which each customer has spent most.
WITH bought AS (
    SELECT o_custkey, l_partkey, sum(l_extendedprice)::DECIMAL(25, 2) AS list_value,
           count(DISTINCT o_orderkey) AS order_count
    FROM src_orders JOIN src_lineitem ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_extendedprice IS NOT NULL
    GROUP BY ALL
)
SELECT o_custkey AS customer_key,
       (row_number() OVER (PARTITION BY o_custkey ORDER BY list_value DESC, l_partkey))::INTEGER AS product_rank,
       l_partkey AS partkey, p_name AS part_name, list_value, order_count
FROM bought LEFT JOIN src_part ON p_partkey = l_partkey
QUALIFY product_rank <= 3
