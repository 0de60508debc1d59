-- The orders whose total is more than a cent per line away from their lines.
SELECT o_orderkey AS order_key, o_totalprice AS totalprice, count(*) AS line_count,
       round(sum(coalesce(l_extendedprice, 0)::DECIMAL(38, 2)
                 * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))), 2)
           ::DECIMAL(25, 2) AS line_total,
       (o_totalprice - line_total)::DECIMAL(25, 2) AS difference
FROM src_orders JOIN src_lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_totalprice
HAVING abs(difference) > 0.01 * line_count
