-- The lines that were open on each day, by region.
WITH days AS (SELECT range::DATE AS snapshot_date FROM range(DATE '2018-01-01', DATE '2024-07-01', INTERVAL 1 DAY))
SELECT snapshot_date, r_name AS region_name, count(*) AS open_lines, count(DISTINCT o_orderkey) AS open_orders,
       count(DISTINCT o_custkey) AS waiting_customers, count(*) FILTER (l_commitdate < snapshot_date) AS overdue_lines,
       coalesce(sum(l_extendedprice), 0)::DECIMAL(25, 2) AS open_value
FROM src_lineitem
JOIN src_orders ON o_orderkey = l_orderkey
JOIN days ON o_orderdate <= snapshot_date AND snapshot_date < coalesce(l_shipdate, DATE '2024-07-01')
LEFT JOIN src_customer ON c_custkey = o_custkey
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
GROUP BY ALL
