-- The outreach metrics per customer and month, with the mean order value to date.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
dated AS (
    SELECT *, date_trunc('month', o_orderdate)::DATE AS order_month,
           avg(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY order_month) AS mean_to_date
    FROM src_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT o_custkey AS customer_key, order_month, count(*) AS order_count,
       min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value,
       avg(o_totalprice) AS avg_order_value, avg(item_count) AS avg_num_items_per_order,
       any_value(mean_to_date) AS avg_order_value_to_date
FROM dated LEFT JOIN items ON l_orderkey = o_orderkey
GROUP BY ALL
