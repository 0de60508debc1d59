-- The customers silent for more than three times their median gap.
WITH days AS (SELECT DISTINCT o_custkey, o_orderdate FROM src_orders WHERE o_orderdate <= DATE '2024-06-30'),
gaps AS (SELECT *, o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS gap FROM days)
SELECT c_custkey AS customer_key, c_name AS customer_name, count(*) AS order_days, max(o_orderdate) AS last_order_date,
       median(gap) AS median_gap_days, (DATE '2024-06-30' - max(o_orderdate))::INTEGER AS silent_days
FROM src_customer JOIN gaps ON o_custkey = c_custkey
GROUP BY ALL
HAVING order_days >= 3 AND silent_days > 3 * median_gap_days
