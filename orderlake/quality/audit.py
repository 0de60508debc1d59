"""Audit the outreach mart for duplicate keys, null keys and metric drift against the latest recorded run."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from orderlake.functions.numbers import is_under, percentage_difference
from orderlake.history import store
from orderlake.history.metrics import (
    DRIFT_THRESHOLD,
    ITEMS_METRIC,
    RUN_METRICS,
    VALUE_METRIC,
    metric_contributions,
    sum_contributions,
)
from orderlake.operators.columns import select_as
from orderlake.operators.duplicates import (
    count_duplicate_rows,
    count_rows,
    duplicate_rows,
)
from orderlake.operators.joins import skew_join
from orderlake.plans.model import Model
from orderlake.plans.outreach import MART_COLUMNS, build_mart_from_metrics
from orderlake.quality.gate import REPORT_COLUMNS
from orderlake.sources.catalog import SourceLike

ALL_KEY_CHECKS = ("unique", "not_null")
# For marts that aggregate orders without a customer into a single null-key row.
UNIQUE_KEY_ONLY = ("unique",)


def _compute_check_metrics(mart: DataFrame, key_checks: Sequence[str]) -> DataFrame:
    """Return one row per check with its `measured` value, computed in a single pass over the mart."""
    contributions = mart.withColumns(metric_contributions())
    if key_checks:
        contributions = contributions.groupBy("customer_key").agg(
            count("*").alias("key_rows"), *sum_contributions()
        )
    violation_counts = {
        "unique": count_duplicate_rows(),
        "not_null": count_rows(col("customer_key").isNull()),
    }
    check_specs = [
        (name, "customer_key", violation_counts[name]) for name in key_checks
    ]
    check_specs += [
        ("drift", metric, total)
        for metric, total in zip(RUN_METRICS, sum_contributions())
    ]
    checks = [
        struct(lit(name), lit(subject), value.cast("double"))
        for name, subject, value in check_specs
    ]
    summary = contributions.agg(array(*checks).alias("checks"))
    return summary.select(inline("checks").alias("check_name", "subject", "measured"))


def _with_baselines(check_metrics: DataFrame, history: DataFrame | None) -> DataFrame:
    """Add each metric's `baseline` from the latest run and that run's `is_readable` flag, or nulls if there is no run."""
    if history is None:
        return check_metrics.selectExpr(
            "*", "double(NULL) AS baseline", "boolean(NULL) AS is_readable"
        )
    latest_metrics = store.extract_comparable_metrics(store.get_latest_run(history))
    return check_metrics.join(
        latest_metrics.unpivot("is_readable", RUN_METRICS, "subject", "baseline"),
        "subject",
        "left",
    )


def audit_mart(
    mart: DataFrame,
    history: DataFrame | None,
    threshold: float | None = DRIFT_THRESHOLD,
    key_checks: Sequence[str] = ALL_KEY_CHECKS,
) -> DataFrame:
    """Return the mart's check report, with an extra `measured` column that holds the run metrics in the drift rows.

    A metric missing from the latest run passes, but a corrupt latest run fails, so corrupt history cannot silently
    disable the check. Set `threshold` to None to disable the drift check for an intentional change.
    """
    is_drift = col("check_name") == "drift"
    measured = col("measured")
    baseline = col("baseline")
    drift = percentage_difference(measured, baseline)
    drift_passed = lit(True)
    if threshold is not None:
        drift_passed = is_under(drift, threshold) | (
            baseline.isNull() & coalesce("is_readable", lit(True))
        )
    return _with_baselines(_compute_check_metrics(mart, key_checks), history).select(
        "check_name",
        "subject",
        when(is_drift, drift).otherwise(measured).alias("observed"),
        when(is_drift, threshold).otherwise(0.0).alias("threshold"),
        when(is_drift, drift_passed).otherwise(measured == 0).alias("passed"),
        measured,
    )


def extract_run_metrics(check_results: Iterable[Row]) -> dict[str, float]:
    """Extract the run metrics from audit results so they can be recorded in the run history."""
    metrics = {result.subject: result.measured for result in check_results}
    return {
        ITEMS_METRIC: metrics[ITEMS_METRIC],
        VALUE_METRIC: int(metrics[VALUE_METRIC]),
    }


def find_duplicate_mart_rows(
    customer_metrics: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the mart rows that violate the uniqueness check.

    A mart key is duplicated if and only if it has multiple names in the customer source, so only names are checked.
    """
    conflicting_names = duplicate_rows(
        select_as(customers, "customer_key", customer_name="name").distinct(),
        "customer_key",
    )
    return skew_join(
        conflicting_names, customer_metrics, "customer_key", "inner", probe=customers
    ).select(*MART_COLUMNS)


def validate_outreach(
    spark: SparkSession,
    source: SourceLike,
    threshold: float = DRIFT_THRESHOLD,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Check the mart's keys and its drift against the latest run in `warehouse_root`, or in `source` if not given."""
    model = Model(spark, source, "customer", "orders", "lineitem")
    mart = build_mart_from_metrics(model.customer_metrics, model.bronze("customer"))
    history = store.read_source_history(
        spark, warehouse_root or source, missing_ok=True
    )
    return audit_mart(mart, history, threshold).select(*REPORT_COLUMNS)


def check_drift(
    spark: SparkSession,
    source: SourceLike,
    threshold: float = DRIFT_THRESHOLD,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Run only the drift checks, which need just the orders and lineitem fact tables."""
    metrics = Model(spark, source, "orders", "lineitem").customer_metrics
    history = store.read_source_history(
        spark, warehouse_root or source, missing_ok=True
    )
    return audit_mart(metrics, history, threshold, key_checks=()).select(
        *REPORT_COLUMNS
    )
