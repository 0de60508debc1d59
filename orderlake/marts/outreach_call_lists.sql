-- The 25 reachable customers of each nation key with the highest mean order value.
WITH means AS (SELECT o_custkey, avg(o_totalprice) AS avg_order_value FROM src_orders GROUP BY ALL)
SELECT c_nationkey AS nationkey,
       (row_number() OVER (PARTITION BY c_nationkey ORDER BY avg_order_value DESC, c_custkey))::INTEGER AS call_rank,
       c_custkey AS customer_key, c_name AS customer_name, c_phone AS phone, c_address AS address, avg_order_value
FROM src_customer JOIN means ON o_custkey = c_custkey
WHERE avg_order_value IS NOT NULL AND regexp_matches(c_phone, '[1-9]')
QUALIFY call_rank <= 25
