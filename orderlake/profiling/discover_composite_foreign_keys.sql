-- Each pair of columns that has nine tenths of its values, together and singly, in a two-column key of another table.
WITH unpivoted AS (
    SELECT 'src_region' AS owner, * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_region)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_nation', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_nation)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_customer', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_customer)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_supplier', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_supplier)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_part', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_part)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_partsupp', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_partsupp)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_orders', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_orders)
        ON COLUMNS(* EXCLUDE line))
    UNION ALL SELECT 'src_lineitem', * FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM src_lineitem)
        ON COLUMNS(* EXCLUDE line))
),
cells AS MATERIALIZED (SELECT owner, line, name, regexp_replace(value, '^INTEGER:', 'BIGINT:') AS typed FROM unpivoted),
singles AS MATERIALIZED (
    SELECT *, sum(n) OVER own AS filled, count(*) OVER own AS keys
    FROM (SELECT owner, name, typed, count(*) AS n FROM cells GROUP BY ALL)
    WINDOW own AS (PARTITION BY owner, name)
),
single_links AS (
    SELECT child.owner AS child_table, child.name AS child, parent.owner AS parent_table, parent.name AS parent
    FROM singles AS child JOIN singles AS parent USING (typed)
    WHERE child.owner <> parent.owner AND parent.keys < parent.filled
    GROUP BY ALL
    HAVING 10 * sum(child.n) >= 9 * min(child.filled)
),
placed AS MATERIALIZED (
    SELECT single_links.*, ordinal_position AS place
    FROM single_links JOIN information_schema.columns ON table_name = parent_table AND column_name = parent
),
proposed AS MATERIALIZED (
    SELECT child_table, [a.child, b.child] AS children, parent_table, [a.parent, b.parent] AS parents
    FROM placed AS a JOIN placed AS b USING (child_table, parent_table)
    WHERE a.place < b.place AND a.child <> b.child
),
first_halves AS MATERIALIZED (
    SELECT cells.owner, names, line, typed
    FROM (SELECT child_table AS owner, children AS names FROM proposed UNION SELECT parent_table, parents FROM proposed)
        AS wanted
    JOIN cells ON cells.owner = wanted.owner AND name = names[1]
),
pairs AS MATERIALIZED (
    SELECT *, sum(n) OVER own AS filled, count(*) OVER own AS keys
    FROM (
        SELECT a.owner, names, a.typed AS one, b.typed AS other, count(*) AS n
        FROM first_halves AS a JOIN cells AS b ON a.owner = b.owner AND a.line = b.line AND b.name = names[2]
        GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY owner, names)
),
links AS (
    SELECT child.owner AS child_table, child.names AS children, parent.owner AS parent_table, parent.names AS parents,
           child.filled::BIGINT AS filled_rows, sum(child.n)::BIGINT AS matched_rows,
           count(*) AS matched_keys, parent.keys AS parent_keys
    FROM pairs AS child JOIN pairs AS parent USING (one, other)
    WHERE parent.keys = parent.filled
    GROUP BY ALL
)
SELECT child_table, array_to_string(children, ',') AS child_columns,
       parent_table, array_to_string(parents, ',') AS parent_columns,
       filled_rows, matched_rows, matched_keys, parent_keys,
       row_number() OVER (
           PARTITION BY child_table, children ORDER BY matched_keys / parent_keys DESC, parent_table, parent_columns
       )::INTEGER AS parent_rank
FROM links SEMI JOIN proposed USING (child_table, children, parent_table, parents)
WHERE 10 * matched_rows >= 9 * filled_rows
