-- Every order line with its offer, product and supplier.
SELECT l_orderkey AS order_key, l_partkey AS partkey, l_suppkey AS suppkey, l_linenumber AS linenumber,
       l_quantity AS quantity, l_extendedprice AS extendedprice, l_discount AS discount, l_tax AS tax,
       l_returnflag AS returnflag, l_linestatus AS linestatus, l_shipdate AS shipdate, l_commitdate AS commitdate,
       l_receiptdate AS receiptdate, l_shipinstruct AS shipinstruct, l_shipmode AS shipmode, l_comment AS comment,
       ps_availqty AS availqty, ps_supplycost AS supplycost, ps_comment AS partsupp_comment,
       p_name AS part_name, p_mfgr AS mfgr, p_brand AS brand, p_type AS type, p_size AS size,
       p_container AS container, p_retailprice AS retailprice, p_comment AS part_comment,
       s_name AS supplier_name, s_address AS address, s_nationkey AS nationkey, s_phone AS phone,
       s_acctbal AS acctbal, s_comment AS supplier_comment
FROM src_lineitem
LEFT JOIN src_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
LEFT JOIN src_part ON p_partkey = l_partkey
LEFT JOIN src_supplier ON s_suppkey = l_suppkey
