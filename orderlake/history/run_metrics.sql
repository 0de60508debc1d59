-- The run metrics, with each mean order value cut to a whole number.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
means AS (
    SELECT o_custkey, avg(o_totalprice) AS mean_value, avg(item_count) AS mean_items
    FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT coalesce(sum(mean_items), 0) AS sum_avg_num_items_per_order,
       coalesce(sum(trunc(mean_value)), 0)::BIGINT AS sum_avg_order_value
FROM means
