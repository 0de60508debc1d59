-- The Kolmogorov-Smirnov distance of each mart metric between the end of 2023 and now. Values are in cents.
WITH items AS (SELECT l_orderkey, 100 * count(l_linenumber) AS item_cents FROM src_lineitem GROUP BY ALL),
priced AS (SELECT *, (o_totalprice * 100)::HUGEINT AS cents FROM src_orders LEFT JOIN items ON l_orderkey = o_orderkey),
marts AS (
    SELECT is_current, min(cents) AS min_order_value, max(cents) AS max_order_value,
           sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) AS avg_order_value,
           (2 * sum(item_cents) + count(item_cents)) // (2 * count(item_cents)) AS avg_num_items_per_order
    FROM priced, (VALUES (false), (true)) AS versions(is_current)
    WHERE is_current OR o_orderdate <= DATE '2023-12-31'
    GROUP BY is_current, o_custkey
),
shares AS (
    SELECT subject, cents,
           count_if(NOT is_current) OVER metric AS previous_count, count_if(is_current) OVER metric AS current_count,
           abs(count_if(NOT is_current) OVER so_far * current_count - count_if(is_current) OVER so_far * previous_count)
               / nullif(previous_count * current_count, 0) AS gap
    FROM (UNPIVOT marts ON COLUMNS(* EXCLUDE (is_current)) INTO NAME subject VALUE cents)
    WINDOW metric AS (PARTITION BY subject), so_far AS (PARTITION BY subject ORDER BY cents)
),
widest AS (SELECT * FROM shares QUALIFY row_number() OVER (PARTITION BY subject ORDER BY gap DESC, cents) = 1)
SELECT 'distribution' AS check_name, subject, gap AS observed, 0.05::DOUBLE AS threshold,
       coalesce(gap < 0.05::DOUBLE, coalesce(previous_count, 0) = 0) AS passed,
       coalesce(previous_count, 0)::BIGINT AS previous_count, coalesce(current_count, 0)::BIGINT AS current_count,
       if(gap IS NULL, NULL, cents::BIGINT * 0.01)::DECIMAL(15, 2) AS at_value
FROM unnest(['min_order_value', 'max_order_value', 'avg_order_value', 'avg_num_items_per_order']) AS metrics(subject)
LEFT JOIN widest USING (subject)
