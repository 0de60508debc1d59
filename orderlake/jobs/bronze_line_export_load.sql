-- Each exported line with its status and, if it fits the schema, its typed fields.
WITH split AS (
    SELECT record_id, list_transform(string_split(raw_line, '|'), lambda field: nullif(field, '')) AS f FROM line_export
),
judged AS (
    SELECT record_id, f,
           CASE WHEN len(f) IS DISTINCT FROM 16 THEN 'field_count'
                WHEN f[1] IS NULL OR NOT list_bool_and(list_transform(f, lambda field, position: field IS NULL OR CASE
                    WHEN position <= 3 THEN regexp_full_match(field, '-?[0-9]+')
                        AND try_cast(field AS BIGINT) IS NOT NULL
                    WHEN position = 4 THEN regexp_full_match(field, '-?[0-9]+')
                        AND try_cast(field AS INTEGER) IS NOT NULL
                    WHEN position <= 8
                        THEN regexp_full_match(field, '-?[0-9]+(\.[0-9][0-9]?)?')
                            AND try_cast(field AS DECIMAL(15, 2)) IS NOT NULL
                    WHEN position BETWEEN 11 AND 13
                        THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field > '0001'
                            AND try_cast(field AS DATE) IS NOT NULL
                    ELSE true END)) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split
)
SELECT record_id, status, f[1]::BIGINT AS order_key, f[2]::BIGINT AS partkey, f[3]::BIGINT AS suppkey,
       f[4]::INTEGER AS linenumber, f[5]::DECIMAL(15, 2) AS quantity, f[6]::DECIMAL(15, 2) AS extendedprice,
       f[7]::DECIMAL(15, 2) AS discount, f[8]::DECIMAL(15, 2) AS tax, f[9] AS returnflag, f[10] AS linestatus,
       f[11]::DATE AS shipdate, f[12]::DATE AS commitdate, f[13]::DATE AS receiptdate,
       f[14] AS shipinstruct, f[15] AS shipmode, f[16] AS comment
FROM (SELECT * REPLACE (if(status = 'ok', f, NULL) AS f) FROM judged)
