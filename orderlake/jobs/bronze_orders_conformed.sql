-- The orders of both systems in one schema.
SELECT 'src_orders' AS source_table,
       o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS orderstatus, o_totalprice AS totalprice,
       o_orderdate AS orderdate, o_orderpriority AS orderpriority, o_clerk AS clerk,
       o_shippriority AS shippriority, o_comment AS comment
FROM src_orders
UNION ALL
SELECT 'orders', o_orderkey, o_custkey, o_orderstatus, try_cast(o_totalprice::VARCHAR AS DECIMAL(15, 2)),
       o_orderdate::DATE, o_orderpriority, NULL, NULL, NULL
FROM orders
