-- Every order line under standard names.
SELECT l_orderkey AS order_key, l_partkey AS partkey, l_suppkey AS suppkey, l_linenumber AS linenumber,
       l_quantity AS quantity, l_extendedprice AS extendedprice, l_discount AS discount, l_tax AS tax,
       l_returnflag AS returnflag, l_linestatus AS linestatus, l_shipdate AS shipdate, l_commitdate AS commitdate,
       l_receiptdate AS receiptdate, l_shipinstruct AS shipinstruct, l_shipmode AS shipmode, l_comment AS comment
FROM src_lineitem
