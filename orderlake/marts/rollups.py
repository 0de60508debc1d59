"""The outreach metrics at other grains: for all customers, by geography and by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    struct,
    trunc,
)

from orderlake.operators.columns import select_as
from orderlake.operators.frames import one_row
from orderlake.operators.joins import join_on_keys
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.plans.outreach import (
    METRICS,
    combined_totals,
    order_metrics,
    order_totals,
    running_totals,
    with_means,
)
from orderlake.quality import checks
from orderlake.quality.gate import enforce
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import Warehouse

ALL_CUSTOMERS_TABLE = "outreach_all_customers"
GEOGRAPHY = ["region_name", "nation_name", "mktsegment"]


def outreach_all_customers(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Validate and write one row per customer, including prospects with no orders."""
    model = Model(spark, source, "customer", "orders", "lineitem")
    customers = select_as(
        model.bronze("customer"), "customer_key", customer_name="name"
    )
    outreach = join_on_keys(
        customers, model.customer_metrics, "customer_key", "left"
    ).select(
        *customers.columns,
        coalesce("order_count", lit(0)).alias("order_count"),
        *METRICS
    )
    # The optimizer knows the metrics join cannot add or drop rows, so these checks scan only the customer keys.
    unique_check = checks.unique(outreach, "customer_key", ALL_CUSTOMERS_TABLE)
    enforce(
        unique_check.unionByName(
            checks.not_null(outreach, ["customer_key"], ALL_CUSTOMERS_TABLE)
        )
    )
    return Warehouse(spark, warehouse_root).replace(ALL_CUSTOMERS_TABLE, outreach)


def outreach_by_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up outreach metrics by region, nation and market segment, with subtotals. Averages are over orders.

    Orders are pre-aggregated to one row per customer. This removes the skew from the dimension join
    and turns the distinct count of customers into a plain count.
    """
    model = Model(spark, source, *CORE_ROLES)
    per_customer = order_totals(model.counted_orders, "customer_key")
    totals = combined_totals(per_customer)
    enriched = join_on_keys(
        per_customer,
        model.dim_customer.select("customer_key", *GEOGRAPHY),
        "customer_key",
        "left",
    )
    per_segment = enriched.groupBy(*GEOGRAPHY).agg(
        count("customer_key").alias("customer_count"), *totals
    )
    # A rollup of empty input has no grand total, so always include a row of zeros.
    zero_row = one_row(
        spark, lit(0).alias("order_count"), lit(0).alias("customer_count")
    )
    level = (len(GEOGRAPHY) - bit_count(grouping_id())).alias("rollup_level")
    rolled_up = (
        per_segment.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*GEOGRAPHY)
        .agg(level, F.sum("customer_count").alias("customer_count"), *totals)
        .filter("order_count > 0 OR rollup_level = 0")
    )
    return with_means(rolled_up).select(
        "rollup_level", *GEOGRAPHY, "order_count", "customer_count", *METRICS
    )


def customer_monthly_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute outreach metrics per customer and order month, with the customer's running average order value."""
    orders = Model(spark, source, "orders", "lineitem").counted_orders.dropna(
        subset=["customer_key", "orderdate"]
    )
    monthly = order_metrics(
        orders, "customer_key", trunc("orderdate", "month").alias("order_month")
    )
    nested = monthly.withColumn("month", struct("order_count", *METRICS))
    cumulative = with_means(
        running_totals(
            nested, "customer_key", "order_month", ["price_sum", "priced_orders"]
        )
    )
    running_mean = col("avg_order_value").alias("avg_order_value_to_date")
    return cumulative.select("customer_key", "order_month", "month.*", running_mean)
