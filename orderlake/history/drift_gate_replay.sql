-- The runs through the gate, one after the other.
WITH RECURSIVE numbers AS (
    SELECT run_id, key AS metric, try_cast(arg_max_null(value, id) ->> '$' AS DOUBLE) AS number
    FROM run_metadata, json_each(CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata END)
    GROUP BY ALL
    HAVING regexp_full_match(arg_max_null(value, id) ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
run_values AS (
    SELECT run_id, metric, if(metric = 'sum_avg_order_value', trunc(number), number) AS number
    FROM numbers WHERE metric IN ('sum_avg_num_items_per_order', 'sum_avg_order_value')
),
runs AS (
    SELECT row_number() OVER (ORDER BY run_id) AS position, run_id, list(number ORDER BY metric) AS figures
    FROM run_values GROUP BY run_id HAVING count(*) = 2
),
replay(position, run_id, baseline_run_id, accepted, kept_run_id, kept_figures) AS (
    SELECT position, run_id, NULL::VARCHAR, true, run_id, figures FROM runs WHERE position = 1
    UNION ALL
    SELECT position, run_id, kept_run_id, is_close,
           if(is_close, run_id, kept_run_id), if(is_close, figures, kept_figures)
    FROM (
        SELECT runs.*, kept_run_id, kept_figures,
               list_bool_and(list_transform(figures, lambda a, i: a = kept_figures[i]
                   OR coalesce(abs((a - kept_figures[i]) / nullif((a + kept_figures[i]) / 2, 0)) * 100 < 5, false)
               )) AS is_close
        FROM replay JOIN runs ON runs.position = replay.position + 1
    )
)
SELECT run_id, baseline_run_id, accepted FROM replay
