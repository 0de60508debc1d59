-- Recency, frequency and money of each buying customer, scored by rank.
WITH buyers AS (
    SELECT o_custkey AS customer_key, (DATE '2024-06-30' - max(o_orderdate))::INTEGER AS recency_days,
           count(*) AS order_count, coalesce(sum(o_totalprice), 0)::DECIMAL(25, 2) AS total_value
    FROM src_orders JOIN src_customer ON c_custkey = o_custkey
    WHERE o_orderdate <= DATE '2024-06-30'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
