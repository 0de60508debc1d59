-- Each feed's runs of arrivals without a gap of more than 12 hours.
WITH arrivals AS (
    SELECT 'order_feed' AS feed, landed_at FROM order_feed
    UNION ALL SELECT 'customer_feed', landed_at FROM customer_feed
    UNION ALL SELECT 'line_export', landed_at FROM line_export
),
gaps AS (
    SELECT *, landed_at > lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at) + INTERVAL 12 HOURS AS ends_silence
    FROM arrivals
),
spells AS (
    SELECT feed, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS row_count
    FROM (SELECT *, count(*) FILTER (ends_silence) OVER (PARTITION BY feed ORDER BY landed_at) AS spell FROM gaps)
    GROUP BY feed, spell
)
SELECT *, (epoch_us(lead(first_landed_at) OVER in_order) - epoch_us(last_landed_at)) // 1000000 AS silence_seconds
FROM spells
WINDOW in_order AS (PARTITION BY feed ORDER BY first_landed_at)
