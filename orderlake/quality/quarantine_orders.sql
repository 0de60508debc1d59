-- The orders that break a rule, with the rules that they break.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_totalprice AS totalprice,
       concat_ws(',',
           if(o_custkey IS NULL, 'null_customer', NULL),
           if(o_custkey IS NOT NULL AND c_custkey IS NULL, 'unknown_customer', NULL),
           if(o_totalprice IS NULL, 'null_price', NULL),
           if(l_orderkey IS NULL, 'no_lines', NULL)) AS reasons
FROM src_orders
LEFT JOIN src_customer ON c_custkey = o_custkey
LEFT JOIN (SELECT DISTINCT l_orderkey FROM src_lineitem) ON l_orderkey = o_orderkey
WHERE reasons <> ''
