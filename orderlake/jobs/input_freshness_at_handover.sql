-- The age in hours of each input.
WITH newest AS (
    SELECT 'src_orders.o_orderdate' AS subject, max(o_orderdate)::TIMESTAMP AS moment FROM src_orders
    UNION ALL SELECT 'src_lineitem.l_shipdate', max(l_shipdate) FROM src_lineitem
    UNION ALL SELECT 'order_feed.changed_at', max(changed_at) FROM order_feed
    UNION ALL SELECT 'customer_feed.changed_at', max(changed_at) FROM customer_feed
    UNION ALL SELECT 'line_export.landed_at', max(landed_at) FROM line_export
),
aged AS (
    SELECT subject, date_trunc('second', moment) AS latest,
           date_diff('second', latest, TIMESTAMP '2024-10-01 06:00:00') / 3600 AS observed
    FROM newest
)
SELECT 'freshness' AS check_name, subject, observed, 12::DOUBLE AS threshold,
       coalesce(observed <= 12, false) AS passed, latest
FROM aged
