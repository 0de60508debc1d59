"""Quarantine orders that would distort the mart or fail its checks, and release them once corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from orderlake.changes.feeds import apply_changes_to_extract
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Snapshot, Warehouse

CLEAN_TABLE = "clean_orders"
QUARANTINE_TABLE = "quarantined_orders"
# The quarantine table before any retry, and a summary of the orders released by retries.
_INITIAL_QUARANTINE_TABLE = "first_quarantined_orders"
_RELEASED_TABLE = "released_orders"
_SUMMARY_COLUMNS = ["order_key", "customer_key", "totalprice", "reasons"]


def with_rule_violations(
    orders: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add `reasons` to each order: a comma-separated list of violated rules, or an empty string if it is valid."""
    # Project only the two keys for the customer lookup, so that full order rows are shuffled only once.
    non_null_keys = orders.select("order_key", "customer_key").dropna()
    orphans = skew_join(
        non_null_keys, customers.select("customer_key"), "customer_key", "anti"
    )
    orphan_flags = orphans.select("order_key", lit(True).alias("is_orphan"))
    line_flags = lines.select("order_key").distinct().withColumn("has_lines", lit(True))
    flagged = join_on_keys(
        join_on_keys(orders, line_flags, "order_key", "left"),
        orphan_flags,
        "order_key",
        "left",
    )
    rules = {
        "null_customer": col("customer_key").isNull(),
        "unknown_customer": col("is_orphan").isNotNull(),
        "null_price": col("totalprice").isNull(),
        "no_lines": col("has_lines").isNull(),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return flagged.select(*orders.columns, reasons.alias("reasons"))


def quarantine_orders(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Route each order to the clean or quarantine table, and return a summary of the quarantined orders."""
    model = Model(spark, source, "customer", "orders", "lineitem")
    checked = with_rule_violations(
        model.fct_orders, model.bronze("customer"), model.fct_lineitem
    )
    destination = when(col("reasons") == "", CLEAN_TABLE).otherwise(QUARANTINE_TABLE)
    with Warehouse(spark, warehouse_root).change() as txn:
        txn.create(CLEAN_TABLE, model.fct_orders.schema)
        txn.create(QUARANTINE_TABLE, checked.schema)
        txn.append_routed(checked, destination)
        txn.share(QUARANTINE_TABLE, as_name=_INITIAL_QUARANTINE_TABLE)
        txn.create(_RELEASED_TABLE, checked.select(*_SUMMARY_COLUMNS).schema)
    return txn.read(QUARANTINE_TABLE).select(*_SUMMARY_COLUMNS)


def retry_quarantine(
    warehouse: Warehouse,
    order_changes: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
) -> None:
    """Apply all order changes so far to quarantined orders and revalidate them against current customers and lines.

    In a single commit, corrected orders move to the clean table, deleted orders are removed, and the rest stay with
    updated values and reasons. The clean table is not read, and a retry that finds no changes modifies no tables.
    """
    with warehouse.change() as txn:
        quarantined = txn.read(QUARANTINE_TABLE)
        matching_changes = skew_join(
            order_changes, quarantined.select("order_key"), "order_key", "semi"
        )
        updated = stage(
            apply_changes_to_extract(
                quarantined.drop("reasons"), matching_changes, "order_key"
            )
        )
        checked = stage(
            with_rule_violations(
                updated, customers, prune_to_batch_keys(lines, updated, "order_key")
            )
        )
        if not quarantined.exceptAll(checked).isEmpty():
            released = checked.filter("reasons = ''")
            txn.append(CLEAN_TABLE, released.drop("reasons"))
            txn.append(_RELEASED_TABLE, released.select(*_SUMMARY_COLUMNS))
            txn.replace(QUARANTINE_TABLE, checked.filter("reasons != ''"))


def quarantine_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each initially quarantined order's status (released, deleted or held) and its old and new reasons."""
    initial = snapshot.read(_INITIAL_QUARANTINE_TABLE).selectExpr(
        "order_key", "reasons AS old_reasons"
    )
    current = (
        snapshot.read(QUARANTINE_TABLE)
        .select(*_SUMMARY_COLUMNS)
        .union(snapshot.read(_RELEASED_TABLE))
    )
    status = "CASE WHEN reasons IS NULL THEN 'deleted' WHEN reasons = '' THEN 'released' ELSE 'held' END AS status"
    return join_on_keys(initial, current, "order_key", "left").selectExpr(
        "order_key",
        status,
        "customer_key",
        "totalprice",
        "old_reasons",
        "nullif(reasons, '') AS new_reasons",
    )


def release_quarantined_orders(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Create the quarantine if needed, retry it with both change feeds applied, and return each order's outcome."""
    model = Model(spark, source, "customer", "lineitem", "order_feed", "customer_feed")
    warehouse = Warehouse(spark, warehouse_root)
    if QUARANTINE_TABLE not in warehouse.snapshot():
        quarantine_orders(spark, source, warehouse.root)
    customers = apply_changes_to_extract(
        model.bronze("customer"), model.bronze("customer_feed"), "customer_key"
    )
    retry_quarantine(
        warehouse, model.bronze("order_feed"), customers, model.fct_lineitem
    )
    return quarantine_outcomes(warehouse.snapshot())
