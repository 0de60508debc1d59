-- The drift of the run metrics against the latest run.
WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL),
means AS (
    SELECT o_custkey, avg(o_totalprice) AS mean_value, avg(item_count) AS mean_items
    FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey
    GROUP BY ALL
),
numbers AS (
    SELECT run_id, key AS metric, try_cast(arg_max_null(value, id) ->> '$' AS DOUBLE) AS number
    FROM run_metadata, json_each(CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata END)
    GROUP BY ALL
    HAVING regexp_full_match(arg_max_null(value, id) ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
run_values AS (
    SELECT run_id, metric, if(metric = 'sum_avg_order_value', trunc(number), number) AS number
    FROM numbers WHERE metric IN ('sum_avg_num_items_per_order', 'sum_avg_order_value')
),
latest AS (FROM run_metadata ORDER BY run_id DESC LIMIT 1),
measured(metric, a) AS (
    SELECT 'sum_avg_num_items_per_order', coalesce(sum(mean_items), 0) FROM means
    UNION ALL SELECT 'sum_avg_order_value', coalesce(sum(trunc(mean_value)), 0) FROM means
),
compared AS (
    SELECT metric,
           CASE WHEN a = 0 AND b = 0 THEN 0 WHEN a = 0 OR b = 0 THEN 100
                ELSE abs((a - b) / nullif((a + b) / 2, 0)) * 100 END AS pct
    FROM measured JOIN (SELECT metric, number AS b FROM run_values JOIN latest USING (run_id)) USING (metric)
)
SELECT 'drift' AS check_name, metric AS subject, pct AS observed, 5::DOUBLE AS threshold,
       if(compared.metric IS NULL,
          NOT EXISTS (FROM latest WHERE try(json_type(metadata)) IS DISTINCT FROM 'OBJECT'),
          coalesce(pct < 5, false)) AS passed
FROM measured LEFT JOIN compared USING (metric)
