"""Jobs that write run metrics to the run history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lit,
    sequence,
    trunc,
)

from orderlake.functions.times import make_run_id
from orderlake.history import store
from orderlake.history.metrics import (
    DRIFT_THRESHOLD,
    RUN_METRICS,
    cast_to_recorded_types,
    metric_contributions,
    compute_run_metrics,
    run_metrics,
)
from orderlake.operators.frames import one_row
from orderlake.plans.model import Model
from orderlake.plans.outreach import order_totals, running_totals, with_means
from orderlake.quality.audit import audit_mart, extract_run_metrics
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse


def read_recorded_runs(warehouse: Warehouse) -> DataFrame:
    """Return the parsed run history, with one row per run and its two metrics."""
    return store.extract_stored_metrics(
        store.read_history(warehouse.snapshot())
    ).select("run_id", *RUN_METRICS)


def append_run(
    warehouse: Warehouse, metrics_df: DataFrame, run_time: datetime | None = None
) -> str:
    """Record one row of metrics under the run ID for `run_time` (default: now) and return that ID.

    Raises `RunRefused` without changing the history if a run is already recorded for the same minute.
    """
    run_id = make_run_id(run_time)
    with warehouse.change() as txn:
        store.record_run(txn, run_id, metrics_df.first().asDict())
    return run_id


def record_run_metrics(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the current run metrics and return the parsed history. A new history is seeded from the source's."""
    warehouse = Warehouse(spark, warehouse_root)
    store.create_history(
        warehouse, store.read_source_history(spark, source, missing_ok=True)
    )
    append_run(warehouse, run_metrics(spark, source), run_time)
    return read_recorded_runs(warehouse)


def outreach_drift_loop(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    baseline_time: datetime = datetime(2024, 9, 15, 10),
    rerun_time: datetime = datetime(2024, 9, 15, 20),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Set up and verify drift monitoring by recording a baseline and checking a rerun against it.

    The baseline stores untruncated sums. The rerun is compared with the baseline read back from storage, and
    its metrics are recorded only if it passes. Returns the parsed history.
    """
    warehouse = Warehouse(spark, warehouse_root)
    metrics_df = Model(spark, source, "orders", "lineitem").customer_metrics
    mart_df = stage(
        metrics_df.select("customer_key", "avg_order_value", "avg_num_items_per_order")
    )
    store.create_history(warehouse)
    append_run(warehouse, compute_run_metrics(mart_df, truncated=False), baseline_time)
    with warehouse.change() as txn:
        audit_results = audit_mart(
            mart_df, store.read_history(txn), threshold, key_checks=()
        ).collect()
        if all(result.passed for result in audit_results):
            store.record_run(
                txn, make_run_id(rerun_time), extract_run_metrics(audit_results)
            )
    return read_recorded_runs(warehouse)


def compute_month_end_metrics(
    counted_orders_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the mart's run metrics as of each month end in a single pass over the orders.

    A customer's contribution changes only in months in which they order. These deltas are summed per month
    and then accumulated, which avoids duplicating orders or customers for every month.
    """
    if first_month.replace(day=1) > last_month:
        raise ValueError(
            f"the first month, {first_month}, is after the last, {last_month}"
        )
    start_month = lit(first_month.replace(day=1))
    end_month = lit(last_month.replace(day=1))
    in_scope_df = counted_orders_df.filter(col("orderdate") <= last_day(end_month))
    monthly_totals_df = order_totals(
        in_scope_df,
        "customer_key",
        greatest(trunc("orderdate", "month"), start_month).alias("month"),
    )
    contributions = {"customer_count": lit(1), **metric_contributions()}
    cumulative_df = with_means(
        running_totals(monthly_totals_df, "customer_key", "month")
    ).withColumns(contributions)

    customer_window = Window.partitionBy("customer_key").orderBy("month")
    deltas_df = cumulative_df.select(
        "month",
        *[
            (col(name) - lag(name, default=0).over(customer_window)).alias(name)
            for name in contributions
        ],
    )
    # An empty delta in the first month is exploded into every run, so months before the first order also get a row.
    seed_df = one_row(counted_orders_df.sparkSession, start_month.alias("month"))
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in contributions]
    monthly_deltas_df = (
        deltas_df.unionByName(seed_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(*sum_exprs)
    )
    exploded_df = monthly_deltas_df.withColumn(
        "run_month", explode(sequence("month", end_month, expr("INTERVAL 1 MONTH")))
    )
    run_id = concat(last_day("run_month").cast("string"), lit("-23-59"))
    return cast_to_recorded_types(
        exploded_df.groupBy(run_id.alias("run_id")).agg(*sum_exprs)
    )


def run_history_backfill(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    first_month: date = date(2018, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Backfill the history with one run per month end, skipping runs that are already recorded."""
    runs_df = stage(
        compute_month_end_metrics(
            Model(spark, source, "orders", "lineitem").counted_orders,
            first_month,
            last_month,
        )
    )
    with Warehouse(spark, warehouse_root).change() as txn:
        store.record_missing_runs(txn, runs_df)
    return runs_df
