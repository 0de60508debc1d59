"""Scheduled refresh: ingest new order and line item files, then audit and publish the mart.

Orders and line items are append-only, so each batch appends partial per-customer totals, publishing merges them, and
no refresh rescans old line items. Item counts are added by whichever arrives second, the order or its line items.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from orderlake.functions.times import make_run_id
from orderlake.history.metrics import DRIFT_THRESHOLD
from orderlake.jobs.deliveries import append_with_schema_evolution
from orderlake.jobs.publish import PUBLISHED_RUN_KEY, PUBLISHED_TABLE, publish_mart
from orderlake.operators.frames import empty_frame
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import join_on_keys
from orderlake.plans.bronze import CORE_ROLES, LINE_SCHEMA, ORDER_SCHEMA
from orderlake.plans.model import Model
from orderlake.plans.outreach import (
    combined_totals,
    item_counts,
    build_mart_from_metrics,
    order_totals,
    with_item_counts,
    with_means,
)
from orderlake.quality.audit import UNIQUE_KEY_ONLY
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import MAX_FOLDERS, Transaction, Warehouse
from orderlake.streaming.intake import backfill, ingest_with_schema_evolution

JOB = "refresh_outreach"
ORDERS_TABLE = "arrived_orders"
LINES_TABLE = "arrived_lineitem"
# One row per order per line item batch.
_ITEM_COUNTS_TABLE = "arrived_item_counts"
# One row per customer as of the last publish, plus one for each later batch that affected the customer.
TOTALS_TABLE = "arrived_customer_totals"
_IS_PUBLISHED_KEY = f"{TOTALS_TABLE}.is_published"


def _create_tables(draft: Transaction) -> None:
    draft.create(ORDERS_TABLE, ORDER_SCHEMA)
    draft.create(LINES_TABLE, LINE_SCHEMA)
    draft.create(
        _ITEM_COUNTS_TABLE, StructType.fromDDL("order_key long, num_lineitems long")
    )
    empty_orders = with_item_counts(draft.read(ORDERS_TABLE), draft.read(LINES_TABLE))
    draft.create(TOTALS_TABLE, order_totals(empty_orders, "customer_key").schema)


def _add_to_totals(draft: Transaction, partial_totals: DataFrame) -> None:
    empty_totals = empty_frame(draft.spark, draft.schema(TOTALS_TABLE))
    append_with_schema_evolution(
        draft,
        TOTALS_TABLE,
        empty_totals.unionByName(partial_totals, allowMissingColumns=True),
    )
    draft.set_note(_IS_PUBLISHED_KEY, False)


def _add_lines(draft: Transaction, batch: DataFrame) -> None:
    previous_counts = draft.read(_ITEM_COUNTS_TABLE)
    lines = append_with_schema_evolution(draft, LINES_TABLE, batch)
    counts = draft.append(
        _ITEM_COUNTS_TABLE, item_counts(lines).select("order_key", "num_lineitems")
    )
    if not draft.partitions(ORDERS_TABLE):
        return
    orders = prune_to_batch_keys(draft.read(ORDERS_TABLE), counts, "order_key")
    pruned_previous_counts = prune_to_batch_keys(previous_counts, counts, "order_key")
    counted_orders = (
        pruned_previous_counts.select("order_key")
        .distinct()
        .withColumn("had_lines", lit(True))
    )
    late_lines = join_on_keys(
        counts.join(orders, "order_key"), counted_orders, "order_key", "left"
    )
    partial_totals = late_lines.groupBy("customer_key").agg(
        F.sum("num_lineitems").alias("item_sum"),
        count_if(col("had_lines").isNull()).alias("orders_with_lines"),
    )
    _add_to_totals(draft, partial_totals)


def _add_orders(draft: Transaction, batch: DataFrame) -> None:
    orders = append_with_schema_evolution(draft, ORDERS_TABLE, batch)
    batch_counts = prune_to_batch_keys(
        draft.read(_ITEM_COUNTS_TABLE), orders, "order_key"
    )
    counts = batch_counts.groupBy("order_key").agg(
        F.sum("num_lineitems").alias("num_lineitems")
    )
    _add_to_totals(
        draft,
        order_totals(join_on_keys(orders, counts, "order_key", "left"), "customer_key"),
    )


def ingest_files(warehouse: Warehouse, landing: str) -> bool:
    """Ingest new files from `<landing>/orders` and `<landing>/lineitem`. Return whether the published mart is stale."""
    with warehouse.change() as draft:
        if TOTALS_TABLE not in draft:
            _create_tables(draft)
    ingest_with_schema_evolution(
        warehouse, JOB, "lineitem", landing, LINES_TABLE, _add_lines
    )
    ingest_with_schema_evolution(
        warehouse, JOB, "orders", landing, ORDERS_TABLE, _add_orders
    )
    return not warehouse.snapshot().note(_IS_PUBLISHED_KEY)


def _publish(
    warehouse: Warehouse,
    customers: DataFrame,
    run_time: datetime | None,
    threshold: float | None,
) -> None:
    with warehouse.change() as draft:
        totals = draft.read(TOTALS_TABLE)
        if not draft.note(_IS_PUBLISHED_KEY):
            totals = draft.replace(
                TOTALS_TABLE,
                totals.groupBy("customer_key").agg(*combined_totals(totals)),
            )
            draft.set_note(_IS_PUBLISHED_KEY, True)
        mart = build_mart_from_metrics(with_means(totals), customers)
        publish_mart(draft, mart, make_run_id(run_time), threshold, UNIQUE_KEY_ONLY)


def scheduled_refresh(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str,
    landing: str,
    threshold: float | None = DRIFT_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scheduler entry point: run one refresh from a landing folder, using the customer dimension from `source`.

    One call catches up on all missed refreshes and publishes once, as of `run_time` (default: now). Repeating a
    completed run is a no-op. If the audit fails, the new rows stay in bronze, readers still see the previous mart, and
    `CheckFailed` is raised. Run IDs have minute granularity, so new files in the same minute as the last publish raise
    `RunRefused`, and the next run publishes them. Returns the published mart.

    The bronze schema evolves with the files. A delivery that cannot be stored losslessly is quarantined and excluded
    from the mart until it is redelivered; `check_deliveries` reports it.
    """
    warehouse = Warehouse(spark, warehouse_root)
    if ingest_files(warehouse, landing) or make_run_id(
        run_time
    ) != warehouse.snapshot().note(PUBLISHED_RUN_KEY):
        _publish(
            warehouse,
            Model(spark, source, "customer", "nation", "region").dim_customer,
            run_time,
            threshold,
        )
    warehouse.compact(MAX_FOLDERS)
    return warehouse.read(PUBLISHED_TABLE)


def refresh_outreach(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = 2,
    threshold: float | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the initial load: backfill from the archived orders and line items, publishing after each new delivery.

    The last delivery is published as of `run_time` (default: now). Run IDs have minute granularity, so earlier
    deliveries use the preceding minutes where available. The drift check is disabled by default, because the mart
    grows sharply with each delivery.
    """
    model = Model(spark, source, *CORE_ROLES)
    warehouse = Warehouse(spark, warehouse_root)
    archived_tables = {role: model.raw(role) for role in ("orders", "lineitem")}
    for landing, num_remaining in backfill(warehouse, JOB, archived_tables, deliveries):
        backdated_time = (run_time or datetime.now(timezone.utc)) - timedelta(
            minutes=num_remaining
        )
        is_run_id_available = make_run_id(backdated_time) > warehouse.snapshot().note(
            PUBLISHED_RUN_KEY, ""
        )
        if ingest_files(warehouse, landing) and (
            is_run_id_available or not num_remaining
        ):
            _publish(
                warehouse,
                model.dim_customer,
                backdated_time if num_remaining else run_time,
                threshold,
            )
    return warehouse.read(PUBLISHED_TABLE)
