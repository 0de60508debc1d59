-- Each column that has nine tenths of its values in a unique column of the same type in another table.
WITH cells AS (
    SELECT 'src_region' AS owner, *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_region) ON COLUMNS(*))
    UNION ALL SELECT 'src_nation', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_nation) ON COLUMNS(*))
    UNION ALL SELECT 'src_customer', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_customer) ON COLUMNS(*))
    UNION ALL SELECT 'src_supplier', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_supplier) ON COLUMNS(*))
    UNION ALL SELECT 'src_part', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_part) ON COLUMNS(*))
    UNION ALL SELECT 'src_partsupp', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_partsupp) ON COLUMNS(*))
    UNION ALL SELECT 'src_orders', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_orders) ON COLUMNS(*))
    UNION ALL SELECT 'src_lineitem', *
    FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_lineitem) ON COLUMNS(*))
),
counted AS (
    SELECT owner, name, regexp_replace(value, '^INTEGER:', 'BIGINT:') AS typed, count(*) AS n FROM cells GROUP BY ALL
),
sized AS (
    SELECT *, sum(n) OVER own AS filled, count(*) OVER own AS keys FROM counted WINDOW own AS (PARTITION BY owner, name)
),
links AS (
    SELECT child.owner AS child_table, child.name AS child_column,
           parent.owner AS parent_table, parent.name AS parent_column,
           child.filled::BIGINT AS filled_rows, sum(child.n)::BIGINT AS matched_rows,
           count(*) AS matched_keys, parent.keys AS parent_keys
    FROM sized AS child JOIN sized AS parent USING (typed)
    WHERE child.owner <> parent.owner AND parent.keys = parent.filled
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY child_table, child_column ORDER BY matched_keys / parent_keys DESC, parent_table, parent_column
)::INTEGER AS parent_rank
FROM links
WHERE 10 * matched_rows >= 9 * filled_rows
