-- The rows and nulls of every bronze column.
WITH counted AS (
    SELECT 'customer' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM src_customer
    UNION ALL BY NAME SELECT 'nation' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM src_nation
    UNION ALL BY NAME SELECT 'region' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM src_region
    UNION ALL BY NAME SELECT 'orders' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM src_orders
    UNION ALL BY NAME SELECT 'lineitem' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM src_lineitem
),
per_column AS (UNPIVOT counted ON COLUMNS(* EXCLUDE (name, row_count)) INTO NAME raw_name VALUE filled)
SELECT name AS table_name,
       CASE raw_name[3:] WHEN 'custkey' THEN 'customer_key' WHEN 'orderkey' THEN 'order_key'
            ELSE raw_name[3:] END AS column_name,
       ordinal_position::INTEGER AS column_position, row_count, row_count - filled AS null_count
FROM per_column
JOIN information_schema.columns AS declared ON declared.table_name = 'src_' || name AND declared.column_name = raw_name
