-- Each run against the run just before it.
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
steps AS (
    SELECT run_id, metric, number AS a, lag(run_id) OVER in_order AS previous_run_id, lag(number) OVER in_order AS b
    FROM (SELECT run_id, unnest(['sum_avg_num_items_per_order', 'sum_avg_order_value']) AS metric FROM run_metadata)
    LEFT JOIN run_values USING (run_id, metric)
    WINDOW in_order AS (PARTITION BY metric ORDER BY run_id)
)
SELECT run_id, metric, previous_run_id, b AS previous_value, a AS current_value,
       CASE WHEN a = 0 AND b = 0 THEN 0 WHEN a = 0 OR b = 0 THEN 100
            ELSE abs((a - b) / nullif((a + b) / 2, 0)) * 100 END AS pct_diff,
       coalesce(pct_diff < 5, false) AS passed
FROM steps
WHERE a IS NOT NULL AND b IS NOT NULL
