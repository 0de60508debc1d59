-- The active customers of each cohort in each later month.
WITH dated AS (
    SELECT o_custkey, o_orderdate,
           date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE AS cohort_month
    FROM src_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, o_orderdate)::INTEGER AS months_since,
       count(DISTINCT o_custkey) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
