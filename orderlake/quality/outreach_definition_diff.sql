-- The customers on whom the layered mart and the analyst's query disagree.
WITH items AS (
    SELECT l_orderkey, count(l_linenumber) AS numbered, count(*) AS all_lines FROM src_lineitem GROUP BY ALL
),
layered AS (
    SELECT o_custkey, avg(o_totalprice) AS layered_value, avg(numbered) AS layered_items
    FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey
    GROUP BY ALL
),
analyst AS (
    SELECT c_custkey, avg(o_totalprice) AS sql_value, avg(all_lines) AS sql_items
    FROM src_orders JOIN items ON l_orderkey = o_orderkey JOIN src_customer ON c_custkey = o_custkey
    GROUP BY ALL
)
SELECT o_custkey AS customer_key, if(c_custkey IS NULL, 'only_layered', 'differs') AS status,
       layered_value, sql_value, layered_items, sql_items
FROM layered LEFT JOIN analyst ON c_custkey = o_custkey
WHERE c_custkey IS NULL
   OR abs(layered_value - sql_value) > 0.000001 OR (layered_value IS NULL) <> (sql_value IS NULL)
   OR abs(layered_items - sql_items) > 0.000001 OR (layered_items IS NULL) <> (sql_items IS NULL)
