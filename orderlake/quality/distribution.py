"""Measure distribution drift between two versions of a table, which sum-based checks cannot detect."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from orderlake.functions.numbers import is_under, rounded_mean
from orderlake.operators.columns import column
from orderlake.operators.frames import one_row
from orderlake.operators.ordered import SumBefore, scan_in_ranges
from orderlake.plans.model import Model
from orderlake.plans.outreach import METRICS, order_totals
from orderlake.sources.catalog import SourceLike
from orderlake.sources.schemas import MONEY
from orderlake.sources.scratch import stage

MAX_DISTANCE = 0.05
_PREVIOUS_CUTOFF = date(2023, 12, 31)
_VERSIONS = ("previous", "current")


def kolmogorov_smirnov(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic for each column. The columns must share a type.

    `subject` is the column name, `distance` is the maximum difference between the two empirical CDFs, and `at_value`
    is the smallest value where it occurs. Null values are ignored. `distance` and `at_value` are null if
    `previous_count` or `current_count` is 0.

    Each table is scanned once. Only distinct values are range-partitioned and sorted, and CDF differences are
    compared as integers.
    """

    def unpivot_values(df: DataFrame, version: str) -> DataFrame:
        exploded = df.select(
            posexplode(array(*map(column, columns))).alias("number", "value")
        )
        return exploded.filter("value IS NOT NULL").withColumns(
            {name: lit(int(name == version)) for name in _VERSIONS}
        )

    combined = unpivot_values(previous, "previous").union(
        unpivot_values(current, "current")
    )
    value_counts = stage(
        combined.groupBy("number", "value").agg(
            *[F.sum(name).alias(name) for name in _VERSIONS]
        )
    )
    totals = {
        index: sizes
        for index, *sizes in value_counts.groupBy("number").sum(*_VERSIONS).collect()
    }
    sample_sizes = [totals.get(index, (0, 0)) for index in range(len(columns))]
    n_previous, n_current = (
        lit(list(sizes))[col("number")].cast("decimal(18,0)")
        for sizes in zip(*sample_sizes)
    )

    prefix_sums = {f"smaller_{name}": SumBefore(col(name)) for name in _VERSIONS}
    cumulative = scan_in_ranges(
        value_counts, "number", ["value"], **prefix_sums
    ).filter(n_previous * n_current > 0)
    gap = F.abs(
        expr("smaller_previous + previous") * n_current
        - expr("smaller_current + current") * n_previous
    )
    value_at_max_gap = min_by("value", struct(-gap, "value")).alias("at_value")
    max_gaps = cumulative.groupBy("number").agg(
        F.max(gap).alias("gap"), value_at_max_gap
    )
    subjects = one_row(
        previous.sparkSession, posexplode(lit(list(columns))).alias("number", "subject")
    )
    return subjects.join(max_gaps, "number", "left").select(
        "subject",
        (col("gap").cast("double") / (n_previous * n_current).cast("double")).alias(
            "distance"
        ),
        n_previous.cast("long").alias("previous_count"),
        n_current.cast("long").alias("current_count"),
        "at_value",
    )


def compare_marts(
    previous: DataFrame, current: DataFrame, threshold: float = MAX_DISTANCE
) -> DataFrame:
    """Report the distribution drift of each customer metric, rounded to cents, between two versions of the mart.

    A metric passes if its distance is below the threshold, or if it has no non-null values in the previous version.
    """
    rounded_metrics = [col(metric).try_cast(MONEY).alias(metric) for metric in METRICS]
    return kolmogorov_smirnov(
        previous.select(*rounded_metrics), current.select(*rounded_metrics), METRICS
    ).select(
        lit("distribution").alias("check_name"),
        "subject",
        col("distance").alias("observed"),
        lit(float(threshold)).alias("threshold"),
        (is_under(col("distance"), threshold) | (col("previous_count") == 0)).alias(
            "passed"
        ),
        "previous_count",
        "current_count",
        "at_value",
    )


def check_distribution_drift(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = _PREVIOUS_CUTOFF,
    threshold: float = MAX_DISTANCE,
) -> DataFrame:
    """Compare each mart metric's distribution over all orders against a baseline of the orders up to the cutoff."""
    orders = Model(spark, source, "orders", "lineitem").counted_orders
    versions = when(col("orderdate") <= cutoff, lit(list(_VERSIONS))).otherwise(
        lit(["current"])
    )
    totals = order_totals(
        orders.withColumn("version", explode(versions)), "version", "customer_key"
    )
    means = {
        "avg_order_value": rounded_mean(col("price_sum"), col("priced_orders")),
        "avg_num_items_per_order": rounded_mean(
            col("item_sum"), col("orders_with_lines")
        ),
    }
    marts = stage(totals.withColumns(means).select("version", *METRICS))
    return compare_marts(
        *(marts.filter(col("version") == name) for name in _VERSIONS), threshold
    )
