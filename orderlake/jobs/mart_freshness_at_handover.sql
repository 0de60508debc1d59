-- The age of the last publication at three moments.
WITH timed AS (
    SELECT run_id, try_strptime(run_id, '%Y-%m-%d-%H-%M') AS ran_at FROM run_metadata
    WHERE strftime(ran_at, '%Y-%m-%d-%H-%M') = run_id AND year(ran_at) > 0
),
latest AS (
    SELECT checked_at, max(run_id) AS latest_run_id, max(ran_at) AS ran_at
    FROM unnest([TIMESTAMP '2017-12-31', TIMESTAMP '2024-07-01', TIMESTAMP '2024-10-01 06:00:00']) AS checks(checked_at)
    LEFT JOIN timed ON ran_at <= checked_at
    GROUP BY ALL
)
SELECT 'freshness' AS check_name, 'customer_outreach_metrics' AS subject,
       date_diff('minute', ran_at, checked_at) / 60 AS observed, 12::DOUBLE AS threshold,
       coalesce(observed <= 12, false) AS passed, checked_at, latest_run_id, ran_at + INTERVAL 10 HOUR AS next_run_due
FROM latest
