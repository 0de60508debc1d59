"""Change feed semantics.

Each change carries the row's full after-image. The latest change per key wins by event time, regardless of landing
time. Stored rows keep the version of the change that produced them, and deleted keys are retained as tombstones, so
applying changes is idempotent and order-independent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from orderlake.changes.ledger import AppliedChangeLedger, hourly_checksums
from orderlake.operators.incremental import period_filters, period_boundaries, time_span
from orderlake.operators.joins import Keys, join_on_keys
from orderlake.operators.ordered import top_per_group
from orderlake.session import map_concurrently, run_concurrently
from orderlake.sources.schemas import CHANGE_HEADER
from orderlake.sources.scratch import materialize_for_size_estimate
from orderlake.sources.warehouse import Warehouse

VERSION_COLUMNS = ["feed_id", "change_type", "changed_at"]
DEFAULT_BATCHES = 3


def is_delete() -> Column:
    return col("change_type").eqNullSafe("D")


def _version() -> Column:
    return struct("changed_at", "feed_id")


def add_initial_version(df: DataFrame) -> DataFrame:
    """Add null version columns to rows that did not come from a feed, so that any change supersedes them."""
    return df.withColumns(
        {name: lit(None).cast(CHANGE_HEADER[name].dataType) for name in VERSION_COLUMNS}
    )


def get_active_records(df: DataFrame) -> DataFrame:
    """Drop tombstones and CDC metadata columns from stored rows or changes."""
    return df.filter(~is_delete()).drop(*CHANGE_HEADER.names)


def get_latest_changes(changes: DataFrame, keys: Keys) -> DataFrame:
    """Deduplicate changes, keeping the latest for each key."""
    return top_per_group(
        changes, keys, [desc("changed_at"), desc("feed_id")], 1, "_rank"
    ).drop("_rank")


def filter_newer_changes(
    changes: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the latest change for each key, if it is newer than every version of that key in `existing`."""
    seen_key = col("_seen_key")
    seen_version = col("_seen_version")
    versions = existing.select(
        col(key).alias("_seen_key"), _version().alias("_seen_version")
    )
    return get_latest_changes(changes, key).join(
        versions, (col(key) == seen_key) & (_version() <= seen_version), "anti"
    )


def build_before_after_rows(
    extract: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return an extract's rows before and after applying all changes, each flagged `in_old`, `in_new` or both."""
    changed_keys = changes.select(key).distinct().withColumn("_is_named", lit(True))
    old = join_on_keys(extract, changed_keys, key, "left").select(
        *extract.columns,
        lit(True).alias("in_old"),
        col("_is_named").isNull().alias("in_new"),
    )
    new = get_active_records(get_latest_changes(changes, key)).select(
        *extract.columns, lit(False).alias("in_old"), lit(True).alias("in_new")
    )
    return old.unionByName(new)


def apply_changes_to_extract(
    extract: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the extract with all upserts and deletes applied."""
    unchanged_rows = join_on_keys(extract, changes.select(key).distinct(), key, "anti")
    return unchanged_rows.unionByName(
        get_active_records(get_latest_changes(changes, key)).select(*extract.columns)
    )


def apply_in_batches(
    warehouse: Warehouse,
    job_name: str,
    feeds: Sequence[DataFrame],
    apply_batch: Callable[..., object],
    batches: int,
) -> None:
    """Split feeds into batches by landing time and call `apply_batch(txn, *feed_batches)` for each, oldest first.

    Each batch is a single commit that also records its change IDs in a per-feed ledger. Later calls process every
    change missing from the ledger, regardless of `landed_at`, to resume an interrupted job or pick up new or late data.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    ledgers = [
        AppliedChangeLedger(f"{job_name}.applied_from_feed_{index}")
        for index in range(len(feeds))
    ]
    checksums = map_concurrently(spark, hourly_checksums, feeds)
    feeds = [
        ledger.unapplied(snapshot, feed, sums)
        for ledger, feed, sums in zip(ledgers, feeds, checksums)
    ]
    spans = map_concurrently(spark, lambda feed: time_span(feed, "landed_at"), feeds)
    boundaries = period_boundaries(
        [timestamp for span in spans for timestamp in span], batches
    )
    batch_filters = period_filters("landed_at", boundaries) if boundaries else []
    for batch_filter in batch_filters:
        feed_batches = [
            materialize_for_size_estimate(feed.filter(batch_filter)) for feed in feeds
        ]
        with warehouse.change() as txn:
            ledger_writes = [
                partial(ledger.enter, txn, batch)
                for ledger, batch in zip(ledgers, feed_batches)
            ]
            if batch_filter is batch_filters[-1]:
                ledger_writes += [
                    partial(ledger.settle, txn, sums)
                    for ledger, sums in zip(ledgers, checksums)
                ]
            run_concurrently(
                spark, partial(apply_batch, txn, *feed_batches), *ledger_writes
            )
