"""Append-only warehouse table for the run history, with one row of `run_id` and JSON `metadata` per run."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, try_element_at

from orderlake.functions.metrics_json import metrics_from_json, metrics_to_json
from orderlake.functions.numbers import truncate
from orderlake.history.metrics import RUN_METRICS, VALUE_METRIC
from orderlake.operators.frames import empty_frame, one_row
from orderlake.sources.catalog import CATALOG, SourceLike, as_source
from orderlake.sources.schemas import RUN_HISTORY
from orderlake.sources.warehouse import Transaction, Snapshot, Warehouse

HISTORY_TABLE = "run_history"


class RunRefused(ValueError):
    """Raised when a run cannot be recorded under the given ID."""


def create_history(
    warehouse: Warehouse, initial_runs_df: DataFrame | None = None
) -> None:
    """Create the history table if it does not exist, optionally seeded with `initial_runs_df`."""
    with warehouse.change() as txn:
        if HISTORY_TABLE in txn:
            return
        if initial_runs_df is None:
            txn.create(HISTORY_TABLE, RUN_HISTORY)
        else:
            txn.replace(HISTORY_TABLE, initial_runs_df.select(*RUN_HISTORY.names))


def read_history(snapshot: Snapshot) -> DataFrame:
    """Return all recorded runs, or an empty DataFrame if the history table does not exist."""
    return snapshot.read_or_empty(HISTORY_TABLE, RUN_HISTORY)


def read_source_history(
    spark: SparkSession, source: SourceLike, missing_ok: bool = False
) -> DataFrame:
    """Read runs from the source's `run_metadata` table or, if the source is a warehouse, from its history table.

    With `missing_ok`, returns an empty DataFrame if neither table exists.
    """
    source = as_source(source)
    if source.format != CATALOG and HISTORY_TABLE in (
        snapshot := Warehouse(spark, source.location).snapshot()
    ):
        return read_history(snapshot)
    try:
        return source.read(spark, "run_metadata")
    except AnalysisException as error:
        if not missing_ok or error.getCondition() not in (
            "PATH_NOT_FOUND",
            "TABLE_OR_VIEW_NOT_FOUND",
        ):
            raise
        return empty_frame(spark, RUN_HISTORY)


def record_run(txn: Transaction, run_id: str, metrics: Mapping[str, float]) -> None:
    """Append one run. Raises `RunRefused` if its ID is already recorded."""
    if not get_run_by_id(read_history(txn), run_id).isEmpty():
        raise RunRefused(f"run {run_id} is already recorded")
    metadata = metrics_to_json(
        *[lit(value).alias(name) for name, value in metrics.items()]
    )
    txn.append(
        HISTORY_TABLE,
        one_row(txn.spark, lit(run_id).alias("run_id"), metadata.alias("metadata")),
    )


def record_missing_runs(txn: Transaction, runs_df: DataFrame) -> None:
    """Append rows of `run_id` and run metrics, skipping IDs that are already recorded."""
    missing_df = runs_df.join(read_history(txn), "run_id", "anti")
    txn.append(
        HISTORY_TABLE,
        missing_df.select("run_id", metrics_to_json(*RUN_METRICS).alias("metadata")),
    )


def get_run_by_id(history_df: DataFrame, run_id: str) -> DataFrame:
    return history_df.filter(col("run_id") == run_id)


def get_latest_run(history_df: DataFrame) -> DataFrame:
    """Return the run with the highest ID regardless of its metadata, or no rows if the history is empty."""
    return history_df.orderBy(desc("run_id")).limit(1)


def with_metric_map(history_df: DataFrame) -> DataFrame:
    """Replace `metadata` with a parsed `metrics` map, which is null where the stored JSON is corrupt."""
    # Wrapping the map in a generator parses it only once, however many downstream filters and columns use it.
    return history_df.select(
        "run_id", explode(array(metrics_from_json(col("metadata")))).alias("metrics")
    )


def extract_stored_metrics(history_df: DataFrame) -> DataFrame:
    """Return each run's two stored metrics (null if missing) and an `is_readable` flag for whether its JSON parsed."""
    metric_columns = [
        try_element_at("metrics", lit(metric)).alias(metric) for metric in RUN_METRICS
    ]
    return with_metric_map(history_df).select(
        "run_id", *metric_columns, col("metrics").isNotNull().alias("is_readable")
    )


def extract_comparable_metrics(history_df: DataFrame) -> DataFrame:
    """Return `extract_stored_metrics` with the order value truncated to a whole number, as in all comparisons."""
    return extract_stored_metrics(history_df).withColumn(
        VALUE_METRIC, truncate(col(VALUE_METRIC))
    )
