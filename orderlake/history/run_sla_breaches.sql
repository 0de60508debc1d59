-- The runs that came more than twelve hours after the one before.
WITH timed AS (
    SELECT run_id, try_strptime(run_id, '%Y-%m-%d-%H-%M') AS ran_at FROM run_metadata
    WHERE strftime(ran_at, '%Y-%m-%d-%H-%M') = run_id AND year(ran_at) > 0
)
SELECT run_id, lag(run_id) OVER in_time AS previous_run_id,
       date_diff('minute', lag(ran_at) OVER in_time, ran_at) AS gap_minutes,
       lag(ran_at) OVER in_time + INTERVAL 12 HOUR AS stale_from
FROM timed
WINDOW in_time AS (ORDER BY ran_at)
QUALIFY gap_minutes > 720
