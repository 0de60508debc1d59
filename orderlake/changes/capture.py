"""Derive a change feed by diffing successive full extracts, for order systems without native CDC."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from orderlake.changes.feeds import apply_in_batches
from orderlake.changes.mart import MART, initialize_mart, refresh_mart
from orderlake.functions.times import to_naive_utc, timestamp_literal
from orderlake.plans.model import Model
from orderlake.session import run_concurrently
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.warehouse import Warehouse

CAPTURED_FEED_TABLE = "captured_order_feed"
CAPTURED_CUSTOMER_FEED_TABLE = "captured_customer_feed"
_FEED_TABLE_BY_KEY = {
    "order_key": CAPTURED_FEED_TABLE,
    "customer_key": CAPTURED_CUSTOMER_FEED_TABLE,
}


class Extract(NamedTuple):
    """A full point-in-time extract of orders and customers, with standardized column names."""

    orders: DataFrame
    customers: DataFrame


def diff_extracts(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per changed key, with its `change_type`, new values and, for updates, `changed_columns`.

    Value comparison is null-safe, and strings must match exactly. Deletes have null values apart from the key.
    """
    value_cols = [name for name in new.columns if name != key]
    before, after = (
        df.select(key, struct(*value_cols).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    diff = before.join(after, key, "full").filter(~col("old").eqNullSafe(col("new")))
    change_type = (
        when(col("old").isNull(), "I").when(col("new").isNull(), "D").otherwise("U")
    )
    changed_names = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_cols
    ]
    changed_columns = when(change_type == "U", concat_ws(",", *changed_names))
    return diff.select(
        change_type.alias("change_type"),
        key,
        "new.*",
        changed_columns.alias("changed_columns"),
    )


def capture_changes(
    warehouse: Warehouse,
    old: DataFrame,
    new: DataFrame,
    extracted_at: datetime,
    key: str = "order_key",
) -> DataFrame:
    """Append the diff between two order or customer extracts to the matching feed table and return the stored changes.

    `changed_at` and `landed_at` are both set to `extracted_at`. Rerunning with the same `extracted_at` adds no rows.
    """
    partition = to_naive_utc(extracted_at).strftime("%Y-%m-%d-%H-%M-%S-%f")
    timestamp = timestamp_literal(extracted_at)
    cdc_metadata = {
        "feed_id": monotonically_increasing_id(),
        "changed_at": timestamp,
        "landed_at": timestamp,
    }
    feed_table = _FEED_TABLE_BY_KEY[key]
    changes = diff_extracts(old, new, key).withColumns(cdc_metadata)
    with warehouse.change() as txn:
        if feed_table not in txn:
            txn.create(feed_table, changes.schema)
        if partition not in txn.partitions(feed_table):
            max_feed_id = txn.read(feed_table).agg(F.max("feed_id")).first()[0] or 0
            changes_with_ids = changes.withColumn(
                "feed_id", col("feed_id") + max_feed_id + 1
            )
            txn.replace_partitions(
                feed_table, changes_with_ids, lit(partition), [partition]
            )
    return txn.read(feed_table, [partition])


def update_mart_from_extracts(
    warehouse: Warehouse,
    old: Extract,
    new: Extract,
    lines: DataFrame,
    extracted_at: datetime,
) -> DataFrame:
    """Capture the changes between two extracts, apply them incrementally, and return the updated mart.

    The first call initializes the mart from `old`, with item counts from `lines`. Each subsequent call must pass the
    preceding extract as `old`. `extracted_at` is the time `new` was extracted.
    """
    with warehouse.change() as txn:
        initialize_mart(txn, old.orders, lines, old.customers)
    tasks = [
        partial(capture_changes, warehouse, *pair, extracted_at, key)
        for *pair, key in zip(old, new, _FEED_TABLE_BY_KEY)
    ]
    run_concurrently(warehouse.spark, *tasks)
    feeds = list(map(warehouse.read, _FEED_TABLE_BY_KEY.values()))
    apply_in_batches(warehouse, f"{MART.name}.captured", feeds, refresh_mart, batches=1)
    return MART.read(warehouse.snapshot())


def capture_order_extract(
    spark: SparkSession,
    source: SourceLike,
    previous: str,
    extracted_at: datetime,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Diff the source orders against the extract at `previous` and store the result as a feed for the order merge."""
    old, new = (
        Model(spark, src).fct_orders
        for src in (replace(as_source(source), location=previous), source)
    )
    return capture_changes(Warehouse(spark, warehouse_root), old, new, extracted_at)


def outreach_from_extracts(
    spark: SparkSession,
    source: SourceLike,
    previous: str,
    extracted_at: datetime,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Incrementally update the mart by diffing the source orders and customers against the extract at `previous`."""
    models = [
        Model(spark, src)
        for src in (replace(as_source(source), location=previous), source)
    ]
    old, new = (Extract(model.fct_orders, model.bronze("customer")) for model in models)
    return update_mart_from_extracts(
        Warehouse(spark, warehouse_root), old, new, models[1].fct_lineitem, extracted_at
    )
