-- The run metrics that a named run and the latest run share.
WITH numbers AS (
    SELECT run_id, key AS metric, try_cast(arg_max_null(value, id) ->> '$' AS DOUBLE) AS number
    FROM run_metadata, json_each(CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata END)
    GROUP BY ALL
    HAVING regexp_full_match(arg_max_null(value, id) ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
run_values AS (
    SELECT run_id, metric, if(metric = 'sum_avg_order_value', trunc(number), number) AS number
    FROM numbers WHERE metric IN ('sum_avg_num_items_per_order', 'sum_avg_order_value')
),
base(base_run_id, metric, a) AS (FROM run_values WHERE run_id = '2018-01-01-00-00'),
latest(latest_run_id, metric, b) AS (FROM run_values WHERE run_id = (SELECT max(run_id) FROM run_metadata))
SELECT metric, base_run_id, latest_run_id, a AS base_value, b AS latest_value,
       CASE WHEN a = 0 AND b = 0 THEN 0 WHEN a = 0 OR b = 0 THEN 100
            ELSE abs((a - b) / nullif((a + b) / 2, 0)) * 100 END AS pct_diff
FROM base JOIN latest USING (metric)
