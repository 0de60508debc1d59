-- Every customer with its nation and region.
SELECT c_custkey AS customer_key,
       c_name AS name, c_address AS address, c_nationkey AS nationkey, c_phone AS phone, c_acctbal AS acctbal,
       c_mktsegment AS mktsegment, c_comment AS comment, n_name AS nation_name, n_regionkey AS regionkey,
       n_comment AS nation_comment, r_name AS region_name, r_comment AS region_comment
FROM src_customer
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
