-- Volume, revenue, late receipts and returns per supplier.
SELECT l_suppkey AS suppkey, s_name AS supplier_name, count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count,
       sum(l_extendedprice::DECIMAL(38, 2) * (1 - coalesce(l_discount, 0))) AS net_revenue,
       count(*) FILTER (l_receiptdate > l_commitdate) / nullif(count(l_receiptdate - l_commitdate), 0) AS late_share,
       count(*) FILTER (l_returnflag = 'R') / count(*) AS return_share
FROM src_lineitem LEFT JOIN src_supplier ON s_suppkey = l_suppkey
GROUP BY ALL
