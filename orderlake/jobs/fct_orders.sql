-- Every order under standard names.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS orderstatus, o_totalprice AS totalprice,
       o_orderdate AS orderdate, o_orderpriority AS orderpriority, o_clerk AS clerk,
       o_shippriority AS shippriority, o_comment AS comment
FROM src_orders
