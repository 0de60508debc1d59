-- A baseline of plain sums, and the rerun if cutting the means moves it by less than 5%.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
means AS (
    SELECT o_custkey, avg(o_totalprice) AS mean_value, avg(item_count) AS mean_items
    FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey
    GROUP BY ALL
),
sums AS (
    SELECT coalesce(sum(mean_items), 0) AS item_sum, coalesce(sum(mean_value), 0) AS plain_sum,
           coalesce(sum(trunc(mean_value)), 0) AS a, trunc(plain_sum) AS b
    FROM means
)
SELECT '2024-09-15-10-00' AS run_id, item_sum AS sum_avg_num_items_per_order, plain_sum AS sum_avg_order_value FROM sums
UNION ALL
SELECT '2024-09-15-20-00', item_sum, a FROM sums
WHERE CASE WHEN a = 0 AND b = 0 THEN 0 WHEN a = 0 OR b = 0 THEN 100
           ELSE abs((a - b) / nullif((a + b) / 2, 0)) * 100 END < 5
