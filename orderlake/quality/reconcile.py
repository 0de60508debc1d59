"""Reconcile two sets of outreach metrics and explain their differences."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from orderlake.functions.numbers import (
    differs,
    is_under,
    mean_of_total,
    percentage_difference,
)
from orderlake.history.metrics import DRIFT_THRESHOLD, RUN_METRICS, metric_contributions
from orderlake.operators.joins import join_on_keys
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike

SEGMENT_COLUMNS = ["region_name", "mktsegment"]

# Percentage differences below this are treated as rounding error.
_TOLERANCE = 1e-6


def compute_means_by_version(
    counted_orders: DataFrame, **versions: tuple[Column, str]
) -> DataFrame:
    """Compute several versions of each customer's mean order value and item count in a single pass.

    Each version is a tuple of (order filter, item count column) and produces the
    columns `<version>_orders`, `<version>_value` and `<version>_items`.
    """
    price_type = counted_orders.schema["totalprice"].dataType
    aggregations = []
    for version, (is_included, item_count_column) in versions.items():
        price = when(is_included, col("totalprice"))
        aggregations += [
            count_if(is_included).alias(f"{version}_orders"),
            mean_of_total(F.sum(price), count(price), price_type).alias(
                f"{version}_value"
            ),
            avg(when(is_included, col(item_count_column))).alias(f"{version}_items"),
        ]
    return counted_orders.groupBy("customer_key").agg(*aggregations)


def means_differ(left: str, right: str) -> Column:
    """Return whether two versions from `compute_means_by_version` differ in either mean."""
    value_differs, items_differ = (
        differs(col(f"{left}_{mean}"), col(f"{right}_{mean}"))
        for mean in ("value", "items")
    )
    return value_differs | items_differ


def outreach_definition_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the customers whose results differ between the layered mart and the analyst's query.

    The analyst's query drops unknown customers and orders without lines, and counts unnumbered lines as items.
    """
    model = Model(spark, source, "customer", "orders", "lineitem")
    means = compute_means_by_version(
        model.counted_orders,
        layered=(lit(True), "num_lineitems"),
        sql=(col("item_count").isNotNull(), "item_count"),
    )
    known_customers = model.bronze("customer").select(
        "customer_key", lit(True).alias("is_known")
    )
    in_sql = col("is_known").isNotNull() & (col("sql_orders") > 0)
    comparison = join_on_keys(means, known_customers, "customer_key", "left").select(
        "customer_key",
        when(~in_sql, "only_layered")
        .when(means_differ("layered", "sql"), "differs")
        .alias("status"),
        "layered_value",
        when(in_sql, col("sql_value")).alias("sql_value"),
        "layered_items",
        when(in_sql, col("sql_items")).alias("sql_items"),
    )
    return comparison.filter(col("status").isNotNull())


def drift_by_segment(
    spark: SparkSession,
    source: SourceLike,
    previous_through: date = date(2023, 12, 31),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Break down drift by region and market segment, comparing current run metrics with those as of an earlier date."""
    model = Model(spark, source, *CORE_ROLES)
    run_filters = {
        "previous": col("orderdate") <= previous_through,
        "current": lit(True),
    }
    means = compute_means_by_version(
        model.counted_orders,
        **{run: (condition, "num_lineitems") for run, condition in run_filters.items()},
    )
    segmented = join_on_keys(
        means,
        model.dim_customer.select("customer_key", *SEGMENT_COLUMNS),
        "customer_key",
        "left",
    )
    contributions = {
        run: metric_contributions(value=f"{run}_value", items=f"{run}_items")
        for run in run_filters
    }
    metrics = [
        struct(
            lit(metric).alias("metric"),
            *[
                F.sum(contributions[run][metric]).cast("double").alias(f"{run}_value")
                for run in run_filters
            ],
        )
        for metric in RUN_METRICS
    ]
    pct_diff = percentage_difference(col("previous_value"), col("current_value"))
    return (
        segmented.groupBy(*SEGMENT_COLUMNS)
        .agg(array(*metrics).alias("metrics"))
        .select(*SEGMENT_COLUMNS, inline("metrics"))
        .withColumn("pct_diff", when(pct_diff < _TOLERANCE, 0.0).otherwise(pct_diff))
        .withColumn("passed", is_under(col("pct_diff"), threshold))
    )
