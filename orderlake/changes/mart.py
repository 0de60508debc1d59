"""Propagate order and customer changes to the per-customer outreach mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderlake.changes.feeds import (
    DEFAULT_BATCHES,
    VERSION_COLUMNS,
    apply_in_batches,
    build_before_after_rows,
    get_active_records,
)
from orderlake.changes.tables import KeyedTable
from orderlake.changes.totals import CustomerTotals
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import join_on_keys
from orderlake.plans.model import Model
from orderlake.plans.outreach import (
    item_counts,
    build_mart_from_metrics,
    with_item_counts,
)
from orderlake.quality import checks
from orderlake.quality.gate import enforce
from orderlake.quality.reconcile import means_differ, compute_means_by_version
from orderlake.session import run_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Warehouse

ORDER_VALUE_COLUMNS = ["order_key", "customer_key", "totalprice"]

# The mart and its state tables, which store only the input columns needed to update a customer.
MART = KeyedTable("incremental_outreach", "customer_key")
ORDERS = KeyedTable("incremental_outreach_orders", "order_key")
TOTALS = CustomerTotals(
    ORDERS, KeyedTable("incremental_outreach_totals", "customer_key")
)
NAMES = KeyedTable("incremental_outreach_names", "customer_key")
ITEM_COUNTS = KeyedTable("incremental_outreach_item_counts", "order_key")


def initialize_mart(
    draft: Transaction, orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> None:
    """Load the mart and its state tables unless the mart exists. This is the only step that reads line items."""
    if MART.exists(draft):
        return

    def load_orders() -> None:
        ITEM_COUNTS.load(
            draft, item_counts(lines).select("order_key", "num_lineitems"), keys=orders
        )
        enriched = join_on_keys(
            orders.select(*ORDER_VALUE_COLUMNS),
            ITEM_COUNTS.read(draft),
            "order_key",
            "left",
        )
        ORDERS.load(draft, enriched, keys=orders)
        TOTALS.load(draft)

    run_concurrently(
        draft.spark,
        load_orders,
        lambda: NAMES.load(draft, customers.select("customer_key", "name")),
    )
    MART.load(
        draft,
        build_mart_from_metrics(TOTALS.metrics(draft), customers),
        keys=TOTALS.metrics(draft),
    )
    enforce(checks.unique(MART.read(draft), "customer_key", MART.name))


def refresh_mart(
    draft: Transaction, order_changes: DataFrame, customer_changes: DataFrame
) -> None:
    """Apply one batch from both feeds, update the affected customers, and check that their keys are unique."""
    order_changes = order_changes.select(*ORDER_VALUE_COLUMNS, *VERSION_COLUMNS)
    counts = prune_to_batch_keys(
        get_active_records(ITEM_COUNTS.read_around(draft, order_changes)),
        order_changes,
        "order_key",
    )
    enriched = join_on_keys(
        ORDERS.effective_changes(draft, order_changes), counts, "order_key", "left"
    )
    order_customer_keys, name_changes = run_concurrently(
        draft.spark,
        lambda: TOTALS.put_orders(draft, enriched),
        lambda: NAMES.merge(draft, customer_changes),
    )
    affected_keys = stage(
        order_customer_keys.union(name_changes.select("customer_key")).distinct()
    )
    names = join_on_keys(
        get_active_records(NAMES.read_around(draft, affected_keys)),
        affected_keys,
        "customer_key",
        "semi",
    )
    updated = MART.replace_keys(
        draft,
        affected_keys,
        build_mart_from_metrics(TOTALS.metrics(draft, affected_keys), names),
    )
    enforce(checks.unique(updated, "customer_key", MART.name))


def outreach_incremental_refresh(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the mart from both feeds, updating only affected customers. The result matches a full rebuild."""
    model = Model(
        spark, source, "customer", "orders", "lineitem", "order_feed", "customer_feed"
    )
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.change() as txn:
        initialize_mart(
            txn, model.fct_orders, model.fct_lineitem, model.bronze("customer")
        )
    feeds = [model.bronze("order_feed"), model.bronze("customer_feed")]
    apply_in_batches(warehouse, MART.name, feeds, refresh_mart, batches)
    return MART.read(warehouse.snapshot())


def outreach_version_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the customers whose mart rows are added, removed or changed by the order feed."""
    model = Model(spark, source, "orders", "lineitem", "order_feed")
    orders = build_before_after_rows(
        model.fct_orders.select(*ORDER_VALUE_COLUMNS),
        model.bronze("order_feed"),
        "order_key",
    )
    means = compute_means_by_version(
        with_item_counts(orders, model.fct_lineitem),
        old=(col("in_old"), "num_lineitems"),
        new=(col("in_new"), "num_lineitems"),
    )
    status = (
        when(col("old_orders") == 0, "added")
        .when(col("new_orders") == 0, "removed")
        .when(means_differ("old", "new"), "changed")
    )
    diff = means.select(
        "customer_key",
        status.alias("status"),
        "old_value",
        "new_value",
        "old_items",
        "new_items",
    )
    return diff.filter(col("status").isNotNull())
