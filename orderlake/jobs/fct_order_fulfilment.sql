-- Each order with the progress of its lines.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderdate AS orderdate,
       count(l_orderkey) AS line_count, count(l_shipdate) AS shipped_lines, count(l_receiptdate) AS received_lines,
       min(l_shipdate) AS first_shipdate,
       if(shipped_lines = line_count, max(l_shipdate), NULL) AS shipped_date,
       if(received_lines = line_count, max(l_receiptdate), NULL) AS received_date,
       (shipped_date - o_orderdate)::INTEGER AS days_to_ship,
       (received_date - o_orderdate)::INTEGER AS days_to_receive
FROM src_orders
LEFT JOIN src_lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_custkey, o_orderdate
