-- The codes of each input that the order system does not define.
WITH counted(subject, strays, example) AS (
    SELECT 'src_customer.c_mktsegment', count(*), min(c_mktsegment)
    FROM src_customer WHERE c_mktsegment NOT IN ('BODYSHOP', 'DEALER', 'FLEET', 'GARAGE', 'RETAIL')
    UNION ALL
    SELECT 'src_orders.o_orderstatus', count(*), min(o_orderstatus)
    FROM src_orders WHERE o_orderstatus NOT IN ('F', 'O', 'P')
    UNION ALL
    SELECT 'src_lineitem.l_returnflag', count(*), min(l_returnflag)
    FROM src_lineitem WHERE l_returnflag NOT IN ('A', 'N', 'R')
    UNION ALL
    SELECT 'src_lineitem.l_linestatus', count(*), min(l_linestatus)
    FROM src_lineitem WHERE l_linestatus NOT IN ('F', 'O')
    UNION ALL
    SELECT 'order_feed.change_type', count(*), min(change_type)
    FROM order_feed WHERE change_type NOT IN ('D', 'I', 'U')
    UNION ALL
    SELECT 'customer_feed.change_type', count(*), min(change_type)
    FROM customer_feed WHERE change_type NOT IN ('D', 'I', 'U')
)
SELECT 'accepted_values' AS check_name, subject, strays::DOUBLE AS observed, 0::DOUBLE AS threshold,
       strays = 0 AS passed, example
FROM counted
