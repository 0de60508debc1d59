-- The numeric members of one named run.
WITH runs AS (FROM run_metadata WHERE run_id = '2018-01-01-00-00'),
numbers AS (
    SELECT run_id, key AS metric, try_cast(arg_max_null(value, id) ->> '$' AS DOUBLE) AS number
    FROM runs, json_each(CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata END)
    GROUP BY ALL
    HAVING regexp_full_match(arg_max_null(value, id) ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT run_id, metric,
       CASE WHEN metric IS NOT NULL THEN 'ok' WHEN try(json_type(metadata)) = 'OBJECT' THEN 'empty'
            ELSE 'corrupt' END AS status,
       number AS metric_value, try_cast(trunc(number) AS BIGINT) AS metric_long
FROM runs LEFT JOIN numbers USING (run_id)
