-- Each inserted order once, with its customer, nation and region.
SELECT DISTINCT feed_id, o_orderkey AS order_key, o_custkey AS customer_key, o_totalprice AS totalprice,
       c_name AS name, c_mktsegment AS mktsegment, n_name AS nation_name, r_name AS region_name
FROM order_feed
LEFT JOIN src_customer ON c_custkey = o_custkey
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
WHERE change_type = 'I'
