"""Warehouse tables with one row per key, maintained by merging batches of changes.

Tables are range-partitioned by key, with boundaries at quantiles so that partitions have similar row counts regardless
of the key distribution. A batch reads and rewrites only the partitions it affects. Only keys are shuffled during a
merge; the rows of a large table are rewritten without a shuffle. Reads are plain scans.
"""

import math
from collections.abc import Iterable, Sized
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    bit_get,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    when,
)

from orderlake.changes.feeds import (
    is_delete,
    get_active_records,
    filter_newer_changes,
    add_initial_version,
)
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import join_on_keys
from orderlake.operators.sizes import is_small
from orderlake.session import map_concurrently
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import MAX_OPEN_PARTITIONS, Transaction, Snapshot

# Spark config key for the target row count per range partition. Lower values give cheaper merges and smaller files.
RANGE_ROWS_SETTING = "spark.orderlake.rowsPerRange"
_DEFAULT_RANGE_ROWS = 8_000_000
# Split a partition once its estimated row count exceeds this multiple of the target.
_MAX_GROWTH = 2
# Quantile accuracy: with a value of N, a boundary is off by at most 1/N of a partition's rows.
_ACCURACY_PER_RANGE = 50


def _constant_array(values: Iterable[float], sql_type: str) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")


def _get_rows_per_range(spark: SparkSession) -> int:
    return int(spark.conf.get(RANGE_ROWS_SETTING, str(_DEFAULT_RANGE_ROWS)))


def _find_range_index(lower_bounds: list[int], key: Column) -> Column:
    """Binary search the sorted lower bounds for a key's range index. Nulls and keys below the first bound map to 0."""
    bounds_array = _constant_array(lower_bounds, "long")

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    steps = lit([2**bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    return aggregate(steps, lit(0), advance) if len(lower_bounds) > 1 else lit(0)


def _range_partition_label(labels: Iterable[str], key: Column) -> Column:
    lower_bounds = sorted(map(int, labels))
    return _constant_array(lower_bounds, "long")[
        _find_range_index(lower_bounds, key)
    ].cast("string")


def _needs_repartition(df: DataFrame, labels: Sized) -> bool:
    """Return whether writing without repartitioning would produce small files, one per task and range partition."""
    return is_small(df) or len(labels) > MAX_OPEN_PARTITIONS


def _anti_join_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join without shuffling `target`, which must be a plain scan of a few partitions.

    If `keys` is large, it is joined to the key column only, to build a per-file deletion bitmap that is then broadcast.
    """
    if is_small(keys) or not target.inputFiles():
        return join_on_keys(target, keys, key, "anti", nulls_match=True)
    row_idx = col("_metadata.row_index")
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_word": shiftright(row_idx, 6),
        "_bit": (row_idx % 64).cast("int"),
    }
    with_positions = target.withColumns(position_cols)
    flagged_keys = keys.withColumn("_is_named", lit(1).cast("long"))
    joined = join_on_keys(
        with_positions.select(key, *position_cols),
        flagged_keys,
        key,
        "left",
        nulls_match=True,
    )
    words = joined.groupBy("_file", "_word").agg(
        expr("bit_or(shiftleft(coalesce(_is_named, 0), _bit)) AS bits")
    )
    bitmaps = words.groupBy("_file").agg(
        sort_array(collect_list(struct("_word", "bits")))["bits"].alias("_mask")
    )
    is_unmatched = bit_get(get("_mask", col("_word").cast("int")), "_bit") == 0
    return (
        with_positions.join(broadcast(stage(bitmaps)), "_file")
        .filter(is_unmatched)
        .select(*target.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with at most one row per integer `key`. The key may be null, except in a change feed."""

    name: str
    key: str

    def exists(self, snapshot: Snapshot) -> bool:
        return self.name in snapshot

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the active rows."""
        return get_active_records(self.read_versions(snapshot))

    def read_versions(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows with their version columns, including tombstones for keys deleted by a feed."""
        return snapshot.read(self.name)

    def read_around(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return `read_versions`, pruned to the partitions that cover the given keys."""
        sizes = snapshot.note(self._layout)
        labels = (
            sizes
            if len(sizes) == 1
            else [
                row[0] for row in keys.select(self._range(sizes)).distinct().collect()
            ]
        )
        return snapshot.read(self.name, labels)

    def read_spans(self, snapshot: Snapshot, spans: DataFrame) -> DataFrame:
        """Return `read_versions`, pruned to the partitions that overlap the given [`least`, `greatest`] key spans."""
        bounds = sorted(map(int, snapshot.note(self._layout)))
        indices = sequence(
            _find_range_index(bounds, col("least")),
            _find_range_index(bounds, col("greatest")),
        )
        overlapping = spans.select(explode(indices)).distinct().collect()
        return snapshot.read(
            self.name, [str(bounds[index]) for (index,) in overlapping]
        )

    def is_cut(self, snapshot: Snapshot) -> bool:
        """Return whether the table has more than one range partition."""
        return len(snapshot.note(self._layout)) > 1

    def range_of(self, snapshot: Snapshot, key: Column) -> Column:
        """Return the label of the range partition that covers `key`."""
        return _range_partition_label(snapshot.note(self._layout), key)

    def load(
        self, txn: Transaction, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Run the initial load if the table does not exist. Any change supersedes the loaded rows.

        `keys` is an optional DataFrame with the same keys that is cheaper to scan, such as `df` before lookup joins.
        """
        if not self.exists(txn):
            sizes = self._cut(df if keys is None else keys)
            txn.replace(
                self.name,
                add_initial_version(df),
                self._range(sizes),
                _needs_repartition(df, sizes),
            )
            txn.set_note(self._layout, sizes)

    def create(self, txn: Transaction, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` plus version columns, if it does not exist."""
        if not self.exists(txn):
            txn.create(self.name, add_initial_version(like).schema)
            txn.set_note(self._layout, {"0": 0})

    def effective_changes(self, snapshot: Snapshot, changes: DataFrame) -> DataFrame:
        """Return the latest change per key in a batch, unless the table already has that version or a newer one."""
        applied_changes = self.read_around(snapshot, changes).filter(
            col("changed_at").isNotNull()
        )
        return filter_newer_changes(
            changes, prune_to_batch_keys(applied_changes, changes, self.key), self.key
        )

    def merge(self, txn: Transaction, changes: DataFrame) -> DataFrame:
        """Merge a batch from a change feed and return the changes that took effect."""
        return self.put(txn, self.effective_changes(txn, changes))

    def replace_keys(
        self, txn: Transaction, keys: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Replace the rows for `keys` with those in `df` and return them as stored. Keys not in `df` are deleted."""
        upserts = add_initial_version(df).withColumn("change_type", lit("U"))
        with_tombstones = join_on_keys(
            keys, upserts, self.key, "left", nulls_match=True
        ).fillna({"change_type": "D"})
        return get_active_records(self.put(txn, with_tombstones))

    def put(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Upsert and return the rows in `df`, which must have the columns of `read_versions`.

        Feed tombstones are retained so that older, late-arriving changes cannot restore deleted keys.
        """
        return self.put_stored(txn, stage(df.select(*txn.schema(self.name).names)))

    def put_stored(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Upsert like `put`, but without staging. `df` must be cheap to read multiple times."""
        df = df.select(*txn.schema(self.name).names)
        sizes = dict(txn.note(self._layout))
        partition_col = self._range(sizes)
        affected = {
            label: sizes[label] + added
            for label, added in df.groupBy(partition_col).count().collect()
        }
        if not affected:
            return df

        def split_partition(label: str) -> dict[str, int]:
            keys = (
                txn.read(self.name, [label])
                .union(df.filter(partition_col == label))
                .select(self.key)
            )
            return self._cut(keys.distinct(), int(label))

        oversized = [
            label
            for label, size in affected.items()
            if size > _MAX_GROWTH * _get_rows_per_range(txn.spark)
        ]
        splits = {label: {label: size} for label, size in (sizes | affected).items()}
        splits.update(
            zip(oversized, map_concurrently(txn.spark, split_partition, oversized))
        )
        sizes = {
            new_label: size
            for split_sizes in splits.values()
            for new_label, size in split_sizes.items()
        }
        rows_to_write = df.filter(~is_delete() | col("changed_at").isNotNull())
        sorted_labels = sorted(affected, key=int)
        # Rewrite a few partitions at a time to limit both the bitmap size and the number of open files per task.
        for offset in range(0, len(sorted_labels), MAX_OPEN_PARTITIONS):
            old_labels = sorted_labels[offset : offset + MAX_OPEN_PARTITIONS]
            new_labels = [
                new_label for label in old_labels for new_label in splits[label]
            ]
            in_chunk = (
                partition_col.isin(old_labels)
                if old_labels != sorted_labels
                else lit(True)
            )
            unchanged = _anti_join_keys(
                txn.read(self.name, old_labels),
                df.filter(in_chunk).select(self.key),
                self.key,
            )
            merged = unchanged.union(rows_to_write.filter(in_chunk))
            txn.replace_partitions(
                self.name,
                merged,
                self._range(sizes),
                new_labels,
                _needs_repartition(merged, new_labels),
            )
        txn.set_note(self._layout, sizes)
        return df

    @property
    def _layout(self) -> str:
        """Name of the metadata entry that maps each partition's lower bound to its estimated row count."""
        return f"{self.name}.ranges"

    def _range(self, labels: Iterable[str]) -> Column:
        return _range_partition_label(labels, col(self.key))

    def _cut(self, keys: DataFrame, start: int = 0) -> dict[str, int]:
        """Compute range partition labels and estimated sizes for `keys`. The first lower bound is at most `start`."""
        count, min_key, max_key = keys.agg(
            F.count(self.key), F.min(self.key), F.max(self.key)
        ).first()
        bounds = {min(start, min_key) if count else start}
        num_ranges = math.ceil(count / _get_rows_per_range(keys.sparkSession))
        if num_ranges > 1:
            fractions = _constant_array(
                (index / num_ranges for index in range(1, num_ranges)), "double"
            )
            quantiles = keys.agg(
                approx_percentile(self.key, fractions, _ACCURACY_PER_RANGE * num_ranges)
            ).first()[0]
            # Quantiles are computed in floating point, so rounding can push a very large key outside the min/max range.
            bounds.update(
                quantile for quantile in quantiles if min_key < quantile <= max_key
            )
        return dict.fromkeys(map(str, bounds), math.ceil(count / len(bounds)))
