-- The numbered lines and all lines of each order key.
SELECT l_orderkey AS order_key, count(l_linenumber) AS num_lineitems, count(*) AS item_count
FROM src_lineitem
GROUP BY ALL
