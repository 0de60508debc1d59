"""Equi-joins that handle key skew on the left side.

A catch-all account or a dominant supplier would send all its rows to one task. Adaptive query execution (AQE)
splits skewed partitions only in some plan shapes, so these joins detect hot keys in a sample and salt just those:
their left rows are distributed across several tasks and their right rows are replicated to each. Sampling affects
only the partitioning, never the join result.

Inputs that grow with the data never get a broadcast hint; Spark broadcasts them when its size check allows.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from orderlake.operators.columns import column, rename_columns, require_columns
from orderlake.operators.sizes import (
    input_bytes,
    is_small,
    rows_per_task,
    shuffle_partitions,
    will_be_broadcast,
)
from orderlake.sources.scratch import stage

log = logging.getLogger(__name__)

# Target sample size for hot key detection.
_SAMPLE_BYTES = 32 * 1024 * 1024
_SAMPLE_ROWS = 1_000_000
# A key is hot if its row count exceeds this fraction of an average partition.
_HOT_KEY_SHARE = 1 / 4
# Salt bucket size as a fraction of a partition, small enough that several buckets can safely share a task.
_SALT_BUCKET_SHARE = 1 / 16

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sample_fraction(df: DataFrame) -> float:
    """Return the fraction of `df` that yields a fixed-size sample. Counts the rows if the byte size is unknown."""
    size_bytes = input_bytes(df)
    return min(
        1.0,
        (
            _SAMPLE_ROWS / max(df.count(), 1)
            if size_bytes is None
            else _SAMPLE_BYTES / max(size_bytes, 1)
        ),
    )


def hot_key_salt_counts(df: DataFrame, keys: Keys) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    The number of hot keys is always less than four times the shuffle partition count, regardless of data size.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hashes = df.select(xxhash64(*key_list(keys)).alias("key_hash")).sample(
        sample_fraction(df), seed=0
    )
    rollup_counts = hashes.rollup("key_hash").count().orderBy(desc("count"), "key_hash")
    counts = dict(
        rollup_counts.limit(1 + math.ceil(num_partitions / _HOT_KEY_SHARE)).collect()
    )
    rows_per_partition = counts.pop(None, 0) / num_partitions
    return {
        key_hash: math.ceil(row_count / (rows_per_partition * _SALT_BUCKET_SHARE))
        for key_hash, row_count in counts.items()
        if row_count > rows_per_partition * _HOT_KEY_SHARE
    }


def _deterministic_salt(df: DataFrame, keys: list[str]) -> Column:
    """Return a salt expression that varies within a key and is stable across task retries.

    It combines the input partition ID, which can separate even identical rows, with one non-key integer column.
    Hashing the whole row would prevent column pruning.
    """
    int_cols = [
        field.name
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, IntegralType)
    ]
    return spark_partition_id() + (
        F.hash(column(int_cols[0])).cast("long") if int_cols else 0
    )


def _salt(
    left: DataFrame, right: DataFrame, keys: list[str], hot: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides so that each matching pair of rows still joins exactly once."""
    counts = pa.table(
        {
            "_hot_hash": pa.array(hot.keys(), pa.int64()),
            "_pieces": pa.array(hot.values(), pa.int32()),
        }
    )
    key_hash = xxhash64(
        *[column(key).try_cast(left.schema[key].dataType) for key in keys]
    )
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hot_keys = broadcast(df.sparkSession.createDataFrame(counts))
        joined = df.join(hot_keys, key_hash == col("_hot_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_hash", "_pieces")

    return (
        add_salt(left, pmod(_deterministic_salt(left, keys), num_buckets).cast("int")),
        add_salt(right, explode(sequence(lit(0), num_buckets - 1))),
    )


def repartition_by_row_count(df: DataFrame, keys: Keys, rows: int) -> DataFrame:
    """Repartition a DataFrame of up to `rows` rows by `keys`, scaling the partition count with the row count.

    AQE sizes tasks by compressed bytes, so a task can get millions of narrow rows, which each of its sorts and
    aggregations buffers again. AQE does not coalesce an explicit partition count.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(rows / rows_per_task(spark))
    if num_tasks <= 1:
        return df
    return df.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism),
        *map(column, key_list(keys)),
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, on: Keys, how: str, nulls_match: bool = False
) -> DataFrame:
    """Join on shared key names, returning the left columns in order followed by the non-key right columns."""
    keys = key_list(on)
    require_columns(left, keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            column(key).eqNullSafe(column(right_key))
            if nulls_match
            else column(key) == column(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    joined = left.join(rename_columns(right, right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "left",
    nulls_match: bool = False,
    probe: DataFrame | None = None,
    left_rows: int = 0,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left` to spread them across tasks.

    `probe` is a DataFrame with the same key distribution as `left` that is cheaper to sample, such as the fact
    table before earlier lookups. If `left_rows` is given, `repartition_by_row_count` bounds the task size of the
    join and of downstream operations on the same keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be balanced by copying its right side")
    keys = key_list(on)
    probe = left if probe is None else probe
    hot = (
        {}
        if is_small(probe) or will_be_broadcast(right)
        else hot_key_salt_counts(probe, keys)
    )
    if not hot:
        return join_on_keys(
            repartition_by_row_count(left, keys, left_rows),
            right,
            keys,
            how,
            nulls_match,
        )
    log.info(
        "cutting %d hot values of %s into %d pieces",
        len(hot),
        ", ".join(keys),
        sum(hot.values()),
    )
    left, right = _salt(left, right, keys, hot)
    salted_keys = [*keys, "_salt"]
    return join_on_keys(
        repartition_by_row_count(left, salted_keys, left_rows),
        right,
        salted_keys,
        how,
        nulls_match,
    ).drop("_salt")


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    suffix: str = "_right",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join `right` onto `left`, appending `suffix` to conflicting right column names.

    Null keys never match, unmatched rows get nulls, and duplicate keys in `right` fan out the left row.
    """
    keys = key_list(on)
    left_names = {name.lower() for name in left.columns}
    renames = {
        name: name + suffix
        for name in right.columns
        if name not in keys and name.lower() in left_names
    }
    return skew_join(left, rename_columns(right, renames), keys, probe=probe)


def star_lookup(
    fact: DataFrame, dimensions: Sequence[tuple[DataFrame, list[str]]]
) -> DataFrame:
    """Left join several dimensions, each on its own keys, shuffling the fact table at most once.

    Dimensions that are too large to broadcast are first joined to the distinct combinations of their keys,
    and the result is joined to the fact once. Non-key column names must be unique across all inputs.
    """
    columns = [
        *fact.columns,
        *[
            name
            for dimension, keys in dimensions
            for name in dimension.drop(*keys).columns
        ],
    ]
    large_dims, small_dims = [], []
    for dimension, keys in dimensions:
        (small_dims if will_be_broadcast(dimension) else large_dims).append(
            (dimension, keys)
        )

    def join_dims(
        rows: DataFrame, dims: list[tuple[DataFrame, list[str]]]
    ) -> DataFrame:
        return reduce(
            lambda joined, dimension: skew_join(joined, *dimension, probe=rows),
            dims,
            rows,
        )

    if len(large_dims) < 2:
        return join_dims(fact, large_dims + small_dims).select(*map(column, columns))
    all_keys = list(dict.fromkeys(key for _, keys in large_dims for key in keys))
    combined = join_dims(stage(fact.select(*all_keys).distinct()), large_dims)
    return join_dims(
        skew_join(fact, combined, all_keys, nulls_match=True), small_dims
    ).select(*map(column, columns))
