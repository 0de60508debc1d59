-- The rows, nulls, distinct values and range of every column.
WITH profiles AS (
    SELECT 'src_customer' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'all_rows': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                    'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR}
            FROM src_customer
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
    UNION ALL
    SELECT 'src_orders' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'all_rows': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                    'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR}
            FROM src_orders
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
    UNION ALL
    SELECT 'src_lineitem' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'all_rows': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                    'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR}
            FROM src_lineitem
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
)
SELECT table_name, column_name, figures.all_rows AS row_count, figures.all_rows - figures.filled AS null_count,
       figures.different AS distinct_count, figures.low AS min_value, figures.high AS max_value
FROM profiles
