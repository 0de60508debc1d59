"""Streaming jobs that consume the order change feed.

Each `update_*` function ingests the new files in a landing folder and returns, so any scheduler can call it.
Each `stream_*` function backfills the corresponding job from the archived feed and returns its table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from orderlake.changes.feeds import VERSION_COLUMNS
from orderlake.changes.mart import ORDER_VALUE_COLUMNS
from orderlake.changes.tables import KeyedTable
from orderlake.changes.totals import CustomerTotals
from orderlake.functions.times import floor_to_seconds, seconds_between
from orderlake.jobs.deliveries import append_with_schema_evolution
from orderlake.operators.incremental import prune_to_batch_keys, unseen_rows
from orderlake.plans import gold
from orderlake.plans.model import Model
from orderlake.plans.outreach import VALUE_METRICS
from orderlake.quality.checks import MAX_AGE_HOURS
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import MAX_FOLDERS, Transaction, Snapshot, Warehouse
from orderlake.streaming.intake import backfill, take_in, ingest_with_schema_evolution

BRONZE_TABLE = "bronze_order_feed"
NEW_ORDERS_TABLE = "new_wide_orders"
LATENESS_TABLE = "order_feed_lateness"
_TIMED_CHANGES_TABLE = "order_feed_lateness_changes"
ORDER_VALUES = KeyedTable("live_order_values", "customer_key")
_ORDER_STATES = KeyedTable("live_order_values_orders", "order_key")
_TOTALS = CustomerTotals(
    _ORDER_STATES, KeyedTable("live_order_values_totals", "customer_key")
)

_LATENESS_SCHEMA = "window_start timestamp_ntz, change_count long, late_count long, max_delay_seconds long"
_WINDOW_SECONDS = 12 * 3600
_DEFAULT_DELIVERIES = 3


def _deduplicate_new_changes(
    txn: Transaction, table: str, changes: DataFrame
) -> DataFrame:
    """Return the changes not already in `table`, deduplicated by `feed_id`."""
    return (
        unseen_rows(changes, txn.read(table), "feed_id")
        if table in txn
        else changes.dropDuplicates(["feed_id"])
    )


def update_bronze_feed(warehouse: Warehouse, landing: str) -> None:
    """Append each change to bronze exactly once with all its columns, no matter how late a duplicate arrives."""

    def process_batch(txn: Transaction, changes: DataFrame) -> None:
        append_with_schema_evolution(
            txn, BRONZE_TABLE, _deduplicate_new_changes(txn, BRONZE_TABLE, changes)
        )

    ingest_with_schema_evolution(
        warehouse, BRONZE_TABLE, "order_feed", landing, BRONZE_TABLE, process_batch
    )


def update_new_orders(
    warehouse: Warehouse, landing: str, dim_customer: DataFrame
) -> None:
    """Append inserted orders enriched with customer, nation and region. Later updates and deletes are ignored."""
    customers = dim_customer.select(
        "customer_key", "name", "mktsegment", "nation_name", "region_name"
    )

    def process_batch(txn: Transaction, changes: DataFrame) -> None:
        inserts = changes.filter(col("change_type") == "I").drop("change_type")
        new_orders = _deduplicate_new_changes(txn, NEW_ORDERS_TABLE, inserts)
        batch_customers = prune_to_batch_keys(customers, inserts, "customer_key")
        txn.append(
            NEW_ORDERS_TABLE,
            gold.wide_orders(new_orders, batch_customers, probe=inserts),
        )

    take_in(
        warehouse,
        NEW_ORDERS_TABLE,
        "order_feed",
        landing,
        process_batch,
        ["feed_id", "change_type", *ORDER_VALUE_COLUMNS],
    )


def update_lateness(warehouse: Warehouse, landing: str) -> None:
    """Count the changes that missed the freshness SLA in each 12-hour event-time window."""
    delay = seconds_between(col("changed_at"), col("landed_at"))

    def process_batch(txn: Transaction, changes: DataFrame) -> None:
        new_changes = _deduplicate_new_changes(txn, _TIMED_CHANGES_TABLE, changes)
        batch_metrics = txn.append(_TIMED_CHANGES_TABLE, new_changes).select(
            floor_to_seconds(col("changed_at"), _WINDOW_SECONDS).alias("window_start"),
            lit(1).cast("long").alias("change_count"),
            (delay > MAX_AGE_HOURS * 3600).cast("long").alias("late_count"),
            floor(delay).cast("long").alias("max_delay_seconds"),
        )
        windows = batch_metrics.unionByName(
            txn.read_or_empty(LATENESS_TABLE, batch_metrics.schema)
        ).groupBy("window_start")
        txn.replace(
            LATENESS_TABLE,
            windows.agg(
                F.sum("change_count").alias("change_count"),
                F.sum("late_count").alias("late_count"),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            ),
        )

    take_in(
        warehouse,
        LATENESS_TABLE,
        "order_feed",
        landing,
        process_batch,
        ["feed_id", "changed_at", "landed_at"],
    )


def update_order_values(warehouse: Warehouse, landing: str) -> None:
    """Incrementally update per-customer order value metrics as orders are inserted, updated, reassigned or deleted."""

    def process_batch(txn: Transaction, changes: DataFrame) -> None:
        _ORDER_STATES.create(txn, like=changes.select(*ORDER_VALUE_COLUMNS))
        _TOTALS.load(txn)
        affected_customers = _TOTALS.put_orders(
            txn, _ORDER_STATES.effective_changes(txn, changes)
        )
        updated_metrics = _TOTALS.metrics(txn, affected_customers).select(
            "customer_key", "order_count", *VALUE_METRICS
        )
        ORDER_VALUES.create(txn, like=updated_metrics)
        ORDER_VALUES.replace_keys(txn, affected_customers, updated_metrics)

    take_in(
        warehouse,
        ORDER_VALUES.name,
        "order_feed",
        landing,
        process_batch,
        [*ORDER_VALUE_COLUMNS, *VERSION_COLUMNS],
    )


def follow_order_feed(
    spark: SparkSession, source: SourceLike, warehouse_root: str, landing: str
) -> DataFrame:
    """Scheduler entry point: update all four tables from `<landing>/order_feed` and return the lateness metrics."""
    customers = Model(spark, source, "customer", "nation", "region").dim_customer
    warehouse = Warehouse(spark, warehouse_root)
    update_enriched = partial(update_new_orders, dim_customer=customers)
    update_fns = [
        update_bronze_feed,
        update_enriched,
        update_order_values,
        update_lateness,
    ]
    map_concurrently(spark, lambda update_fn: update_fn(warehouse, landing), update_fns)
    warehouse.compact(MAX_FOLDERS)
    return warehouse.snapshot().read_or_empty(
        LATENESS_TABLE, StructType.fromDDL(_LATENESS_SCHEMA)
    )


def _run_backfill(
    model: Model,
    warehouse_root: str | None,
    job: str,
    update_fn: Callable[[Warehouse, str], None],
    deliveries: int,
) -> Snapshot:
    warehouse = Warehouse(model.spark, warehouse_root)
    for landing, _ in backfill(
        warehouse, job, {"order_feed": model.raw("order_feed")}, deliveries
    ):
        update_fn(warehouse, landing)
    return warehouse.snapshot()


def stream_order_feed_bronze(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = _DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill and return the deduplicated bronze order feed."""
    snapshot = _run_backfill(
        Model(spark, source),
        warehouse_root,
        BRONZE_TABLE,
        update_bronze_feed,
        deliveries,
    )
    return snapshot.read(BRONZE_TABLE)


def stream_wide_orders(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = _DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill and return new orders enriched with customer, nation and region, for immediate outreach."""
    model = Model(spark, source, "order_feed", "customer", "nation", "region")
    update_fn = partial(update_new_orders, dim_customer=model.dim_customer)
    snapshot = _run_backfill(
        model, warehouse_root, NEW_ORDERS_TABLE, update_fn, deliveries
    )
    return snapshot.read(NEW_ORDERS_TABLE)


def stream_feed_lateness(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = _DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill and return the change count, late change count and maximum delay per 12-hour window."""
    snapshot = _run_backfill(
        Model(spark, source),
        warehouse_root,
        LATENESS_TABLE,
        update_lateness,
        deliveries,
    )
    return snapshot.read(LATENESS_TABLE)


def stream_customer_order_values(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = _DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill and return per-customer order value metrics, excluding deleted orders."""
    snapshot = _run_backfill(
        Model(spark, source),
        warehouse_root,
        ORDER_VALUES.name,
        update_order_values,
        deliveries,
    )
    return ORDER_VALUES.read(snapshot)
