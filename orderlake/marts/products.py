"""Line item metrics by supplier, brand, customer and basket."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
    year,
)

from orderlake.operators.columns import select_as
from orderlake.operators.cooccurrence import frequent_pairs
from orderlake.operators.joins import skew_join, join_on_keys, lookup
from orderlake.operators.ordered import top_per_group
from orderlake.plans.model import Model
from orderlake.session import run_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage

_AMOUNT_TYPE = "decimal(38,4)"


def _net_price() -> Column:
    return col("extendedprice") * (1 - coalesce("discount", lit(0)))


def supplier_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute volume, revenue, late receipt rate and return rate per supplier. Null supplier keys form one row."""
    model = Model(spark, source, "lineitem", "supplier")
    metrics = {
        "line_count": count("*"),
        "order_count": count_distinct("order_key"),
        "net_revenue": F.sum(_net_price()).cast(_AMOUNT_TYPE),
        "late_share": avg((col("receiptdate") > col("commitdate")).cast("int")),
        "return_share": avg(col("returnflag").eqNullSafe("R").cast("int")),
    }
    per_supplier = model.wide_lineitem.groupBy("suppkey").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    supplier_names = select_as(
        model.bronze("supplier"), "suppkey", supplier_name="name"
    )
    return join_on_keys(per_supplier, supplier_names, "suppkey", "left").select(
        *supplier_names.columns, *metrics
    )


def brand_margin_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute revenue, supply cost and margin by brand and ship year, over line items with a known cost.

    Line items are pre-aggregated by part, supplier and year before costs and brands are joined.
    """
    model = Model(spark, source, "lineitem", "part", "partsupp")
    has_amounts = col("extendedprice").isNotNull() & col("quantity").isNotNull()
    part_supplier_totals = model.wide_lineitem.groupBy(
        "partkey", "suppkey", year("shipdate").alias("ship_year")
    ).agg(
        count("*").alias("lines"),
        count_if(has_amounts).alias("lines_with_amounts"),
        F.sum(when(has_amounts, _net_price())).alias("revenue"),
        F.sum(when(has_amounts, col("quantity"))).alias("quantity"),
    )
    with_costs = join_on_keys(
        part_supplier_totals, model.bronze("partsupp"), ["partkey", "suppkey"], "left"
    )
    enriched = lookup(
        with_costs,
        model.bronze("part").select("partkey", "brand"),
        "partkey",
        probe=model.wide_lineitem,
    )
    has_cost = col("supplycost").isNotNull()
    per_brand = enriched.groupBy("brand", "ship_year").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(has_cost, col("lines_with_amounts")).otherwise(0)).alias(
            "costed_lines"
        ),
        F.sum(when(has_cost, col("revenue"))).cast(_AMOUNT_TYPE).alias("net_revenue"),
        F.sum(col("quantity") * col("supplycost"))
        .cast(_AMOUNT_TYPE)
        .alias("supply_cost"),
    )
    return per_brand.withColumn(
        "margin", (col("net_revenue") - col("supply_cost")).cast(_AMOUNT_TYPE)
    )


def purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the total value at list price and the order count per customer and purchased product."""
    buyers = orders.select("order_key", "customer_key").dropna()
    customer_lines = skew_join(
        lines.dropna(subset=["partkey"]),
        buyers,
        "order_key",
        "inner",
        left_rows=lines.count(),
    )
    return customer_lines.groupBy("customer_key", "partkey").agg(
        F.sum("extendedprice").alias("list_value"),
        count_distinct("order_key").alias("order_count"),
    )


def customer_top_products(
    spark: SparkSession, source: SourceLike, per_customer: int = 3
) -> DataFrame:
    """Return each customer's top products by spend at list price, as talking points for outreach calls."""
    model = Model(spark, source, "orders", "lineitem", "part")
    spend = purchases(
        model.fct_orders, model.fct_lineitem.dropna(subset=["extendedprice"])
    )
    top_products = top_per_group(
        spend,
        "customer_key",
        [desc("list_value"), "partkey"],
        per_customer,
        "product_rank",
    )
    part_names = select_as(model.bronze("part"), "partkey", part_name="name")
    return lookup(top_products, part_names, "partkey", probe=model.fct_lineitem).select(
        "customer_key",
        "product_rank",
        "partkey",
        "part_name",
        "list_value",
        "order_count",
    )


def products_bought_together(
    spark: SparkSession, source: SourceLike, min_orders: int = 3
) -> DataFrame:
    """Return cross-sell candidates: product pairs that co-occur in at least `min_orders` orders.

    `lift` is the ratio of observed co-occurrences to those expected if the products were independent.
    """
    lines = select_as(
        Model(spark, source).fct_lineitem, basket="order_key", item="partkey"
    )
    basket_items = stage(lines.dropna().distinct())
    pairs, num_baskets = run_concurrently(
        spark,
        lambda: frequent_pairs(basket_items, min_orders),
        lambda: basket_items.select("basket").distinct().count(),
    )
    pairs = pairs.toDF("partkey_a", "partkey_b", "pair_orders")
    for key, count_col in (("partkey_a", "orders_a"), ("partkey_b", "orders_b")):
        products = basket_items.select(col("item").alias(key))
        pairs = lookup(
            pairs,
            products.groupBy(key).agg(count("*").alias(count_col)),
            key,
            probe=products,
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders") * float(num_baskets) / lift_denominator
    )
