-- The changes, late changes and longest delay of each half day.
SELECT time_bucket(INTERVAL 12 HOUR, changed_at) AS window_start, count(*) AS change_count,
       count(*) FILTER (landed_at > changed_at + INTERVAL 12 HOUR) AS late_count,
       floor(max(epoch_us(landed_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT feed_id, changed_at, landed_at FROM order_feed)
GROUP BY ALL
