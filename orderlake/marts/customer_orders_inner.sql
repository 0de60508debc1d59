-- The orders that have lines and a known customer.
SELECT c_custkey AS customer_key, c_name AS customer_name, o_orderkey AS order_key, o_totalprice AS totalprice,
       count(*) AS item_count
FROM src_orders JOIN src_lineitem ON l_orderkey = o_orderkey JOIN src_customer ON c_custkey = o_custkey
GROUP BY ALL
