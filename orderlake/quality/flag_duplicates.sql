-- Every line, flagged if its order and line number repeat.
SELECT l_orderkey AS order_key, l_linenumber AS linenumber, l_partkey AS partkey, l_suppkey AS suppkey,
       l_quantity AS quantity, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS is_duplicated
FROM src_lineitem
