"""Build the outreach mart from all current data: the extract, both change feeds and new orders' exported line items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes.feeds import apply_changes_to_extract
from orderlake.functions.times import make_run_id
from orderlake.history.metrics import DRIFT_THRESHOLD
from orderlake.jobs.ingest import EXPORTED_LINES_TABLE, load_line_export
from orderlake.jobs.publish import PUBLISHED_TABLE, publish_mart
from orderlake.plans.model import Model
from orderlake.plans.outreach import (
    build_mart_from_metrics,
    order_metrics,
    with_item_counts,
)
from orderlake.quality.audit import UNIQUE_KEY_ONLY
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import Warehouse


def outreach_with_exported_lines(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    run_time: datetime | None = None,
    threshold: float | None = DRIFT_THRESHOLD,
) -> DataFrame:
    """Apply both change feeds and publish the mart, counting line items from both the extract and the export.

    Exported lines with identical text are deduplicated as redeliveries; lines that differ at all count separately.
    Invalid lines are quarantined. Raises `CheckFailed` without publishing on a duplicate customer key or on drift.
    """
    model = Model(
        spark,
        source,
        "customer",
        "orders",
        "lineitem",
        "order_feed",
        "customer_feed",
        "line_export",
    )
    warehouse = Warehouse(spark, warehouse_root)
    load_line_export(warehouse, model.raw("line_export"))
    exported_df = (
        warehouse.read(EXPORTED_LINES_TABLE)
        .select("order_key", "linenumber", "line_digest")
        .distinct()
    )
    lines_df = model.fct_lineitem.select("order_key", "linenumber").union(
        exported_df.drop("line_digest")
    )
    orders_df = apply_changes_to_extract(
        model.fct_orders, model.bronze("order_feed"), "order_key"
    )
    customers_df = apply_changes_to_extract(
        model.bronze("customer"), model.bronze("customer_feed"), "customer_key"
    )
    mart_df = build_mart_from_metrics(
        order_metrics(with_item_counts(orders_df, lines_df), "customer_key"),
        customers_df,
    )
    with warehouse.change() as txn:
        publish_mart(txn, mart_df, make_run_id(run_time), threshold, UNIQUE_KEY_ONLY)
    return txn.read(PUBLISHED_TABLE)
