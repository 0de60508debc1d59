-- Every order with its customer, nation and region.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS orderstatus, o_totalprice AS totalprice,
       o_orderdate AS orderdate, o_orderpriority AS orderpriority, o_clerk AS clerk,
       o_shippriority AS shippriority, o_comment AS comment,
       c_name AS name, c_address AS address, c_nationkey AS nationkey, c_phone AS phone, c_acctbal AS acctbal,
       c_mktsegment AS mktsegment, c_comment AS comment_right, n_name AS nation_name, n_regionkey AS regionkey,
       n_comment AS nation_comment, r_name AS region_name, r_comment AS region_comment
FROM src_orders
LEFT JOIN src_customer ON c_custkey = o_custkey
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
