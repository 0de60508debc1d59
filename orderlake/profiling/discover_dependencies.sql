-- Every set of candidate columns against every other candidate. A set is a number with one bit per column.
WITH candidates AS (
    SELECT 'src_lineitem' AS table_name,
           ['l_orderkey', 'l_partkey', 'l_quantity', 'l_extendedprice', 'l_tax', 'l_shipmode'] AS names,
           [l_orderkey::TEXT, l_partkey::TEXT, l_quantity::TEXT, l_extendedprice::TEXT, l_tax::TEXT, l_shipmode]
               AS cells
    FROM src_lineitem
    UNION ALL
    SELECT 'src_orders', ['o_custkey', 'o_orderstatus', 'o_orderpriority', 'o_shippriority'],
           [o_custkey::TEXT, o_orderstatus, o_orderpriority, o_shippriority::TEXT]
    FROM src_orders
    UNION ALL
    SELECT 'src_part', ['p_mfgr', 'p_brand', 'p_type', 'p_container'], [p_mfgr, p_brand, p_type, p_container]
    FROM src_part
),
combinations AS (
    SELECT table_name, bits, dependent, list_filter(cells, lambda cell, place: (bits >> (place - 1)) & 1 = 1) AS given,
           cells[dependent], count(*) AS n
    FROM candidates, range(64) AS sets(bits), range(1, 7) AS places(dependent)
    WHERE bits < (1 << len(names)) AND dependent <= len(names) AND (bits >> (dependent - 1)) & 1 = 0
    GROUP BY ALL
),
holding AS (
    SELECT table_name, bits, dependent, count(*) AS group_count,
           sum(size - most)::BIGINT AS violating_rows, sum(size)::BIGINT AS row_count
    FROM (SELECT table_name, bits, dependent, given, sum(n) AS size, max(n) AS most FROM combinations GROUP BY ALL)
    GROUP BY ALL
    HAVING 20 * violating_rows <= row_count
)
SELECT table_name,
       coalesce(array_to_string(list_filter(names, lambda name, place: (bits >> (place - 1)) & 1 = 1), ','), '')
           AS determinant_columns,
       names[dependent] AS dependent_column, group_count, violating_rows, row_count
FROM holding JOIN (SELECT DISTINCT table_name, names FROM candidates) USING (table_name)
WHERE NOT EXISTS (
    FROM holding AS smaller
    WHERE smaller.table_name = holding.table_name AND smaller.dependent = holding.dependent
        AND smaller.bits < holding.bits AND smaller.bits & holding.bits = smaller.bits
)
