-- The control totals that each stored dataset must show.
SELECT unnest(['bronze_customer', 'dim_customer']) AS dataset, count(*) AS row_count,
       count(DISTINCT c_custkey) AS key_count, sum(c_acctbal)::DECIMAL(25, 2) AS control_total
FROM src_customer
UNION ALL
SELECT 'bronze_nation', count(*), count(DISTINCT n_nationkey), NULL FROM src_nation
UNION ALL
SELECT 'bronze_region', count(*), count(DISTINCT r_regionkey), NULL FROM src_region
UNION ALL
SELECT unnest(['bronze_orders', 'fct_orders', 'wide_orders']), count(*),
       count(DISTINCT o_orderkey), sum(o_totalprice)::DECIMAL(25, 2)
FROM src_orders
UNION ALL
SELECT unnest(['bronze_lineitem', 'fct_lineitem', 'wide_lineitem']), count(*),
       count(DISTINCT l_orderkey), sum(l_extendedprice)::DECIMAL(25, 2)
FROM src_lineitem
UNION ALL
SELECT 'customer_outreach_metrics', count(*), count(o_custkey), sum(greatest_price)::DECIMAL(25, 2)
FROM (SELECT o_custkey, max(o_totalprice) AS greatest_price FROM src_orders GROUP BY ALL)
