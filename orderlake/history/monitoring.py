"""Run history reports: recorded metrics, drift and missed runs.

The source for these jobs is either a warehouse, whose published runs are read, or a source with a `run_metadata` table.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    inline,
    lit,
    make_dt_interval,
    size,
    struct,
    substring,
    when,
)

from orderlake.functions.numbers import (
    is_under,
    percentage_difference,
    truncate_to_long,
)
from orderlake.functions.times import (
    format_run_id,
    parse_run_id,
    seconds_between,
    timestamp_literal,
)
from orderlake.history import store
from orderlake.history.metrics import (
    DRIFT_THRESHOLD,
    ITEMS_METRIC,
    RUN_METRICS,
    VALUE_METRIC,
)
from orderlake.operators.ordered import Next, Previous, scan_in_order
from orderlake.operators.sizes import shuffle_partitions
from orderlake.plans.outreach import MART_TABLE
from orderlake.quality.checks import MAX_AGE_HOURS
from orderlake.quality.gate import report_columns
from orderlake.sources.catalog import SourceLike

# SLA for the maximum interval between consecutive runs.
MAX_GAP_MINUTES = 12 * 60
# A run must start this many hours before the mart would go stale.
RUN_HOURS = 2
# Percentage differences below this are treated as rounding error.
_FLOAT_TOLERANCE = 1e-6


def _run_day_prefix() -> Column:
    """Return the date prefix of a run ID, which partitions IDs of any format into contiguous ranges."""
    return substring("run_id", 1, len("yyyy-MM-dd"))


def _unpivot_metrics(**fields: Callable[[str], Column]) -> Column:
    rows = [
        struct(
            lit(metric).alias("metric"),
            *[get_value(metric).alias(name) for name, get_value in fields.items()],
        )
        for metric in RUN_METRICS
    ]
    return inline(array(*rows))


def explode_metrics(history: DataFrame) -> DataFrame:
    """Return one row per run and numeric metric. A run with no metrics gets one row marked empty or corrupt."""
    metrics = col("metrics")
    status = (
        when(metrics.isNull(), "corrupt")
        .when(size(metrics) == 0, "empty")
        .otherwise("ok")
    )
    exploded = store.with_metric_map(history).select(
        "run_id",
        status.alias("status"),
        explode_outer(metrics).alias("metric", "metric_value"),
    )
    return exploded.select(
        "run_id",
        "metric",
        "status",
        "metric_value",
        truncate_to_long(col("metric_value")).alias("metric_long"),
    )


def compare_metrics(base_run: DataFrame, latest_run: DataFrame) -> DataFrame:
    """Compare two individual runs on each run metric present in both."""

    def unpivot_run(run: DataFrame, prefix: str) -> DataFrame:
        unpivoted = store.extract_comparable_metrics(run).unpivot(
            "run_id", RUN_METRICS, "metric", f"{prefix}_value"
        )
        return unpivoted.dropna().withColumnRenamed("run_id", f"{prefix}_run_id")

    pct_diff = percentage_difference(col("base_value"), col("latest_value"))
    return (
        unpivot_run(base_run, "base")
        .join(unpivot_run(latest_run, "latest"), "metric")
        .select(
            "metric",
            "base_run_id",
            "latest_run_id",
            "base_value",
            "latest_value",
            pct_diff.alias("pct_diff"),
        )
    )


def compute_run_drift(
    history: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Check each run for drift against the previous run, on each metric present in both."""
    # The history is small on disk but slow to parse, so repartition first to parallelize parsing.
    runs = store.extract_comparable_metrics(
        history.repartition(shuffle_partitions(history.sparkSession), _run_day_prefix())
    )
    paired = scan_in_order(
        runs,
        [],
        ["run_id"],
        _run_day_prefix(),
        previous=Previous(struct("run_id", *RUN_METRICS)),
    )
    comparisons = paired.select(
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        _unpivot_metrics(previous_value=col("previous").getField, current_value=col),
    )
    return (
        comparisons.dropna()
        .select(
            "run_id", "metric", "previous_run_id", "previous_value", "current_value"
        )
        .withColumn(
            "pct_diff",
            percentage_difference(col("current_value"), col("previous_value")),
        )
        .withColumn("passed", is_under(col("pct_diff"), threshold))
    )


def find_run_gaps(
    history: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return runs more than `max_gap_minutes` after the previous run, ignoring IDs that are not valid timestamps."""
    runs = history.select(
        "run_id", parse_run_id(col("run_id")).alias("ran_at")
    ).dropna()
    paired = scan_in_order(
        runs,
        [],
        ["ran_at"],
        col("ran_at").cast("date"),
        previous=Previous(col("ran_at")),
    )
    previous_ran_at = col("previous")
    gaps = paired.select(
        "run_id",
        format_run_id(previous_ran_at).alias("previous_run_id"),
        (seconds_between(previous_ran_at, col("ran_at")) / 60)
        .cast("long")
        .alias("gap_minutes"),
        (previous_ran_at + make_dt_interval(mins=lit(max_gap_minutes))).alias(
            "stale_from"
        ),
    )
    return gaps.filter(col("gap_minutes") > max_gap_minutes)


def build_publication_report(
    history: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Report each run's metrics, its drift and time gap from the previous run, and whether it is the latest."""
    lag_lead = {
        "previous": Previous(struct("run_id", *RUN_METRICS)),
        "following": Next(col("run_id")),
    }
    runs = scan_in_order(
        store.extract_comparable_metrics(history),
        [],
        ["run_id"],
        _run_day_prefix(),
        **lag_lead,
    )
    gap = (
        seconds_between(
            parse_run_id(col("previous.run_id")), parse_run_id(col("run_id"))
        )
        / 60
    ).cast("long")

    def compute_drift(metric: str) -> Column:
        pct_diff = percentage_difference(col(metric), col("previous")[metric])
        return when(pct_diff < _FLOAT_TOLERANCE, 0.0).otherwise(pct_diff)

    return runs.select(
        "run_id",
        truncate_to_long(col(VALUE_METRIC)).alias(VALUE_METRIC),
        ITEMS_METRIC,
        col("previous.run_id").alias("previous_run_id"),
        compute_drift(VALUE_METRIC).alias("value_pct_diff"),
        compute_drift(ITEMS_METRIC).alias("items_pct_diff"),
        gap.alias("gap_minutes"),
        coalesce(gap > max_gap_minutes, lit(False)).alias("sla_breached"),
        col("following").isNull().alias("is_latest"),
    )


def measure_mart_freshness(
    history: DataFrame,
    check_times: Sequence[datetime],
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Report the hours since the latest run at or before each check time. The check fails if there is no such run."""
    ran_at = col("ran_at")
    checked_at = col("checked_at")
    check_timestamps = map(timestamp_literal, dict.fromkeys(check_times))
    latest_runs = array(
        *[struct(ts, F.max(when(ran_at <= ts, ran_at))) for ts in check_timestamps]
    )
    summary = history.select(parse_run_id(col("run_id")).alias("ran_at")).agg(
        latest_runs.alias("latest")
    )
    age_hours = seconds_between(ran_at, checked_at).cast("double") / 3600
    return summary.select(inline("latest").alias("checked_at", "ran_at")).select(
        *report_columns("freshness", lit(MART_TABLE), age_hours, max_age_hours),
        checked_at,
        format_run_id(ran_at).alias("latest_run_id"),
        (
            ran_at
            + make_dt_interval(secs=lit(round((max_age_hours - RUN_HOURS) * 3600)))
        ).alias("next_run_due"),
    )


def run_history_decode(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Decode the stored JSON of all runs into metric rows, flagging empty or corrupt runs."""
    return explode_metrics(store.read_source_history(spark, source))


def run_history_latest(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the metric rows of the latest run, which is the baseline for the next run's drift check."""
    return explode_metrics(
        store.get_latest_run(store.read_source_history(spark, source))
    )


def run_history_by_id(
    spark: SparkSession, source: SourceLike, run_id: str = "2018-01-01-00-00"
) -> DataFrame:
    """Return the metric rows of the given run, or an empty result if it does not exist."""
    return explode_metrics(
        store.get_run_by_id(store.read_source_history(spark, source), run_id)
    )


def compare_runs(
    spark: SparkSession, source: SourceLike, base_run_id: str = "2018-01-01-00-00"
) -> DataFrame:
    """Compare the latest run's metrics with those of the given baseline run."""
    history = store.read_source_history(spark, source)
    return compare_metrics(
        store.get_run_by_id(history, base_run_id), store.get_latest_run(history)
    )


def run_history_drift(
    spark: SparkSession, source: SourceLike, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Check every recorded run for drift against the previous run."""
    return compute_run_drift(store.read_source_history(spark, source), threshold)


def run_sla_breaches(
    spark: SparkSession, source: SourceLike, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Report gaps between runs that breached the SLA, and when the mart became stale."""
    return find_run_gaps(store.read_source_history(spark, source), max_gap_minutes)


def published_runs(
    spark: SparkSession, source: SourceLike, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """List published runs with their metrics, drift and gap since the previous run, flagging the current version."""
    return build_publication_report(
        store.read_source_history(spark, source), max_gap_minutes
    )


def check_mart_freshness(
    spark: SparkSession,
    source: SourceLike,
    as_of: datetime | Sequence[datetime],
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Report the age of the published mart at `as_of` (UTC) to detect a job that has stopped running."""
    history = store.read_source_history(spark, source, missing_ok=True)
    return measure_mart_freshness(
        history, [as_of] if isinstance(as_of, datetime) else as_of, max_age_hours
    )
