-- The run metrics of each region and market segment at the end of 2023 and now.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
means AS (
    SELECT o_custkey, r_name, c_mktsegment, avg(o_totalprice) AS value_now, avg(item_count) AS items_now,
           avg(o_totalprice) FILTER (o_orderdate <= DATE '2023-12-31') AS value_then,
           avg(item_count) FILTER (o_orderdate <= DATE '2023-12-31') AS items_then
    FROM src_orders
    LEFT JOIN items ON l_orderkey = o_orderkey
    LEFT JOIN src_customer ON c_custkey = o_custkey
    LEFT JOIN src_nation ON n_nationkey = c_nationkey
    LEFT JOIN src_region ON r_regionkey = n_regionkey
    GROUP BY ALL
),
sums(region_name, mktsegment, metric, a, b) AS (
    SELECT r_name, c_mktsegment, 'sum_avg_order_value',
           coalesce(sum(trunc(value_then)), 0), coalesce(sum(trunc(value_now)), 0)
    FROM means GROUP BY ALL
    UNION ALL
    SELECT r_name, c_mktsegment, 'sum_avg_num_items_per_order',
           coalesce(sum(items_then), 0), coalesce(sum(items_now), 0)
    FROM means GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN a = 0 AND b = 0 THEN 0 WHEN a = 0 OR b = 0 THEN 100
                   ELSE abs((a - b) / nullif((a + b) / 2, 0)) * 100 END AS pct
    FROM sums
)
SELECT region_name, mktsegment, metric, a AS previous_value, b AS current_value,
       if(pct < 0.000001, 0, pct) AS pct_diff, coalesce(pct < 5, false) AS passed
FROM compared
