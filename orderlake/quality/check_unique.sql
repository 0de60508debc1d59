-- The rows of each input whose key repeats.
WITH counted AS (
    SELECT 'src_customer(c_custkey)' AS subject, count(*) AS repeated
    FROM (FROM src_customer QUALIFY count(*) OVER (PARTITION BY c_custkey) > 1)
    UNION ALL
    SELECT 'src_orders(o_orderkey)' AS subject, count(*) AS repeated
    FROM (FROM src_orders QUALIFY count(*) OVER (PARTITION BY o_orderkey) > 1)
    UNION ALL
    SELECT 'src_lineitem(l_orderkey,l_linenumber)' AS subject, count(*) AS repeated
    FROM (FROM src_lineitem QUALIFY count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1)
    UNION ALL
    SELECT 'order_feed(feed_id)' AS subject, count(*) AS repeated
    FROM (FROM order_feed QUALIFY count(*) OVER (PARTITION BY feed_id) > 1)
    UNION ALL
    SELECT 'customer_feed(feed_id)' AS subject, count(*) AS repeated
    FROM (FROM customer_feed QUALIFY count(*) OVER (PARTITION BY feed_id) > 1)
)
SELECT 'unique' AS check_name, subject, repeated::DOUBLE AS observed, 0::DOUBLE AS threshold, repeated = 0 AS passed
FROM counted
