-- Revenue, supply cost and margin by brand and shipping year.
WITH lines AS (
    SELECT *, l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND ps_supplycost IS NOT NULL AS is_costed
    FROM src_lineitem
    LEFT JOIN src_part ON p_partkey = l_partkey
    LEFT JOIN src_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
)
SELECT p_brand AS brand, year(l_shipdate)::INTEGER AS ship_year, count(*) AS line_count,
       count(*) FILTER (is_costed) AS costed_lines,
       sum(l_extendedprice::DECIMAL(38, 2) * (1 - coalesce(l_discount, 0))) FILTER (is_costed) AS net_revenue,
       sum(l_quantity::DECIMAL(38, 2) * ps_supplycost) FILTER (is_costed) AS supply_cost,
       net_revenue - supply_cost AS margin
FROM lines
GROUP BY brand, ship_year
