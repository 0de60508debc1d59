-- The run metrics at every month end, each computed from scratch.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2018-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS t(month)
),
means AS (
    SELECT month_end, o_custkey, avg(o_totalprice) AS mean_value, avg(item_count) AS mean_items
    FROM src_orders
    JOIN month_ends ON o_orderdate <= month_end
    LEFT JOIN items ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT month_end::VARCHAR || '-23-59' AS run_id, count(means.month_end) AS customer_count,
       coalesce(sum(mean_items), 0) AS sum_avg_num_items_per_order,
       coalesce(sum(trunc(mean_value)), 0)::BIGINT AS sum_avg_order_value
FROM month_ends LEFT JOIN means USING (month_end)
GROUP BY ALL
