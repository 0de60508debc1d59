"""Outreach metrics: minimum, maximum and average order value, and average items per order.

Orders are first reduced to partial aggregates that can be merged across batches or groups, and averages
are computed last. Every mart that exposes these metrics is built from the functions in this module.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, try_divide
from pyspark.sql.types import DoubleType, FloatType

from orderlake.functions.numbers import finite_or_null, mean_of_total
from orderlake.operators.columns import select_as
from orderlake.operators.joins import join_on_keys

VALUE_METRICS = ["min_order_value", "max_order_value", "avg_order_value"]
METRICS = [*VALUE_METRICS, "avg_num_items_per_order"]
MART_COLUMNS = ["customer_key", "customer_name", *METRICS]

# Output table name of the mart.
MART_TABLE = "customer_outreach_metrics"

# The function that merges each partial aggregate across groups.
_MERGE_AGGREGATES = {
    "order_count": F.sum,
    "min_order_value": F.min,
    "max_order_value": F.max,
    "price_sum": F.sum,
    "priced_orders": F.sum,
    "item_sum": F.sum,
    "orders_with_lines": F.sum,
}


def item_counts(line_items: DataFrame) -> DataFrame:
    """Count line items per order: those with a non-null line number (`num_lineitems`) and all rows (`item_count`)."""
    counts = [
        count("linenumber").alias("num_lineitems"),
        count("*").alias("item_count"),
    ]
    return line_items.groupBy("order_key").agg(*counts)


def with_item_counts(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Add `item_counts` to each order. Orders without line items get nulls, which excludes them from item averages.

    Line items are aggregated before the join, so both sides have one row per order and neither can be skewed.
    """
    return join_on_keys(orders, item_counts(line_items), "order_key", "left")


def order_totals(
    orders: DataFrame, *keys: str | Column, also: Iterable[Column] = ()
) -> DataFrame:
    """Aggregate orders to one row of totals per group. Item totals are included if `num_lineitems` is present.

    NaN and infinite floating-point prices are treated as null. `also` lists additional aggregates to compute.
    """
    price = col("totalprice")
    if isinstance(orders.schema["totalprice"].dataType, (DoubleType, FloatType)):
        price = finite_or_null(price)
    aggregates = [
        count("*").alias("order_count"),
        F.min(price).alias("min_order_value"),
        F.max(price).alias("max_order_value"),
        F.sum(price).alias("price_sum"),
        count(price).alias("priced_orders"),
    ]
    if "num_lineitems" in orders.columns:
        aggregates += [
            F.sum("num_lineitems").alias("item_sum"),
            count("num_lineitems").alias("orders_with_lines"),
        ]
    return orders.groupBy(*keys).agg(*aggregates, *also)


def combined_totals(totals: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge `order_totals` rows, preserving each column's type."""
    fields = [field for field in totals.schema if field.name in _MERGE_AGGREGATES]
    return [
        _MERGE_AGGREGATES[field.name](field.name).cast(field.dataType).alias(field.name)
        for field in fields
    ]


def running_totals(
    totals: DataFrame, key: str, period: str, columns: Iterable[str] = _MERGE_AGGREGATES
) -> DataFrame:
    """Convert `order_totals` per key and period to running totals. Each key has only one row per period to sort."""
    window = (
        Window.partitionBy(key)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.withColumns(
        {name: _MERGE_AGGREGATES[name](name).over(window) for name in columns}
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add the average order value and, if item totals are present, items per order. Null if there are no values."""
    sum_type = totals.schema["price_sum"].dataType
    avg_value = mean_of_total(col("price_sum"), col("priced_orders"), sum_type)
    if isinstance(sum_type, DoubleType):
        # Clamp the average to [min, max], since floating-point rounding in the sum can push it out of range.
        avg_value = greatest("min_order_value", least("max_order_value", avg_value))
    means = {"avg_order_value": avg_value}
    if "item_sum" in totals.columns:
        means["avg_num_items_per_order"] = try_divide("item_sum", "orders_with_lines")
    return totals.withColumns(means)


def order_metrics(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute totals and averages for each group of orders."""
    return with_means(order_totals(orders, *keys))


def roll_up(wide_orders_with_counts: DataFrame) -> DataFrame:
    """Aggregate to the mart grain: one row per customer with orders, plus one for orders with a null customer key."""
    group_cols = ["customer_key", col("name").alias("customer_name")]
    return order_metrics(wide_orders_with_counts, *group_cols).select(*MART_COLUMNS)


def outreach_mart(wide_orders: DataFrame, wide_lineitem: DataFrame) -> DataFrame:
    """Build the mart from the two materialized wide tables."""
    return roll_up(with_item_counts(wide_orders, wide_lineitem))


def build_mart_from_metrics(
    customer_metrics: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the mart from per-customer `order_metrics`, for jobs that do not otherwise need the wide tables.

    Looking up customer names after aggregation joins one row per customer instead of one per order.
    """
    customer_names = select_as(customers, "customer_key", customer_name="name")
    return join_on_keys(
        customer_metrics, customer_names, "customer_key", "left"
    ).select(*MART_COLUMNS)
