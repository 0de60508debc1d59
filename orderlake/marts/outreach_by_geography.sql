-- The outreach metrics by region, nation and market segment, with subtotals.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL)
SELECT (3 - grouping(r_name) - grouping(n_name) - grouping(c_mktsegment))::INTEGER AS rollup_level,
       r_name AS region_name, n_name AS nation_name, c_mktsegment AS mktsegment,
       count(*) AS order_count, count(DISTINCT o_custkey) AS customer_count,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order
FROM src_orders
LEFT JOIN items ON l_orderkey = o_orderkey
LEFT JOIN src_customer ON c_custkey = o_custkey
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
