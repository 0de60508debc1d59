"""Restate the stored monthly order summary after late-arriving orders, corrections and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from orderlake.changes.feeds import build_before_after_rows
from orderlake.operators.columns import select_as
from orderlake.operators.joins import join_on_keys
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Warehouse

SUMMARY_TABLE = "monthly_orders"


def _month_label() -> Column:
    return coalesce(col("order_month").cast("string"), lit("undated"))


def summarize_monthly_orders(orders: DataFrame) -> DataFrame:
    """Return the order count and total price per month. Orders with a null date form one group."""
    return orders.groupBy(trunc("orderdate", "month").alias("order_month")).agg(
        count("*").alias("orders"), coalesce(F.sum("totalprice"), lit(0)).alias("total")
    )


def store_summary(warehouse: Warehouse, summary: DataFrame) -> None:
    """Write the initial summary, partitioned by month."""
    warehouse.replace(SUMMARY_TABLE, summary, _month_label())


def restate_summary(txn: Transaction, orders: DataFrame) -> DataFrame:
    """Update the stored summary to match `orders` and return the months that changed.

    Only the partitions for those months are rewritten.
    """
    old = select_as(
        txn.read(SUMMARY_TABLE), "order_month", old_orders="orders", old_total="total"
    )
    new = select_as(
        summarize_monthly_orders(orders),
        "order_month",
        new_orders="orders",
        new_total="total",
    )
    joined = join_on_keys(old, new, "order_month", "full", nulls_match=True).fillna(0)
    has_changed = (col("old_orders") != col("new_orders")) | (
        col("old_total") != col("new_total")
    )
    changed = stage(joined.filter(has_changed))
    if months := [month for month, in changed.select(_month_label()).collect()]:
        restated = select_as(
            changed.filter("new_orders > 0"),
            "order_month",
            orders="new_orders",
            total="new_total",
        )
        txn.replace_partitions(SUMMARY_TABLE, restated, _month_label(), months)
    return changed.select(
        "order_month", "old_orders", "new_orders", "old_total", "new_total"
    )


def restate_order_months(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Restate the months changed by the order feed. The first run initializes the summary from the extract."""
    model = Model(spark, source, "orders", "order_feed")
    warehouse = Warehouse(spark, warehouse_root)
    if SUMMARY_TABLE not in warehouse.snapshot():
        store_summary(warehouse, summarize_monthly_orders(model.fct_orders))
    current_orders = build_before_after_rows(
        model.fct_orders, model.bronze("order_feed"), "order_key"
    ).filter("in_new")
    with warehouse.change() as txn:
        return restate_summary(txn, current_orders)
