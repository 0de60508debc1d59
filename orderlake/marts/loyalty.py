"""Customer loyalty metrics: RFM scores, lapsed customers and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    trunc,
    zip_with,
)

from orderlake.functions.times import calendar_months_between
from orderlake.operators.columns import select_as
from orderlake.operators.ordered import quantile_scores
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage

# The last day that the extract covers.
EXTRACT_DAY = date(2024, 6, 30)


def customer_rfm_scores(
    spark: SparkSession, source: SourceLike, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Score known customers with orders from 1 to 5 on recency, frequency and monetary value. Ties share a score."""
    model = Model(spark, source, "customer", "orders")
    rfm_metrics = (
        model.fct_orders.filter(col("orderdate") <= as_of)
        .groupBy("customer_key")
        .agg(
            datediff(lit(as_of), F.max("orderdate")).alias("recency_days"),
            count("*").alias("order_count"),
            coalesce(F.sum("totalprice"), lit(0)).alias("total_value"),
        )
    )
    matched = stage(rfm_metrics.join(model.bronze("customer"), "customer_key", "semi"))
    return quantile_scores(
        matched,
        5,
        r_score=-col("recency_days"),
        f_score=col("order_count"),
        m_score=col("total_value") * 100,
    )


def _median_gap(days: Column) -> Column:
    """Return the exact median gap between consecutive dates in a sorted array of at least two dates."""
    num_gaps = size(days) - 1
    gaps = sort_array(
        zip_with(F.slice(days, 2, num_gaps), F.slice(days, 1, num_gaps), datediff)
    )
    return (
        get(gaps, shiftright(num_gaps - 1, 1)) + get(gaps, shiftright(num_gaps, 1))
    ) / 2


def lapsed_customers(
    spark: SparkSession,
    source: SourceLike,
    as_of: date = EXTRACT_DAY,
    min_order_days: int = 3,
    gap_factor: float = 3,
) -> DataFrame:
    """Return win-back candidates: customers inactive for over `gap_factor` times their median gap between orders."""
    model = Model(spark, source, "customer", "orders")
    # The collect_set size is bounded by the number of calendar days, regardless of a customer's order count.
    order_dates = (
        model.fct_orders.filter(col("orderdate") <= as_of)
        .groupBy("customer_key")
        .agg(sort_array(collect_set("orderdate")).alias("days"))
    )
    gap_stats = order_dates.filter(size("days") >= min_order_days).select(
        "customer_key",
        size("days").cast("long").alias("order_days"),
        array_max("days").alias("last_order_date"),
        _median_gap(col("days")).alias("median_gap_days"),
        datediff(lit(as_of), array_max("days")).alias("silent_days"),
    )
    lapsed = gap_stats.filter(col("silent_days") > gap_factor * col("median_gap_days"))
    return select_as(
        model.bronze("customer"), "customer_key", customer_name="name"
    ).join(lapsed, "customer_key")


def customer_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = Model(spark, source).fct_orders.dropna(
        subset=["customer_key", "orderdate"]
    )
    # The collect_set and window partition sizes are both bounded by the number of calendar months.
    order_months = orders.groupBy("customer_key").agg(
        collect_set(trunc("orderdate", "month")).alias("months")
    )
    activity = (
        order_months.withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            calendar_months_between(col("cohort_month"), col("month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum active count equals the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn("retention", col("active_customers") / col("cohort_size"))
