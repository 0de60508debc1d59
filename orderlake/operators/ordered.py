"""Compute order-dependent columns without sorting an entire table or hot key in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderlake.functions.times import epoch_seconds
from orderlake.operators.joins import (
    Keys,
    skew_join,
    hot_key_salt_counts,
    join_on_keys,
    key_list,
)
from orderlake.operators.sizes import is_small, shuffle_partitions
from orderlake.sources.scratch import stage

_VALUES_PER_SLICE = 10_000
_SECONDS_PER_SLICE = 4
# Number of partial top-N lists merged in one task.
_LISTS_PER_MERGE = 16
# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Keys, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle as well, so each input task sends at most `limit` rows per
    group. This holds for limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    window = Window.partitionBy(*key_list(keys)).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def top_per_large_group(
    df: DataFrame, keys: Keys, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Like `top_per_group`, but for any limit. Spreads each group across all tasks and merges the top rows in rounds."""
    num_buckets = shuffle_partitions(df.sparkSession)
    while num_buckets > 1:
        bucketed = df.withColumn("_list", pmod(xxhash64(*df.columns), lit(num_buckets)))
        df = top_per_group(
            bucketed, [*key_list(keys), "_list"], order, limit, rank_col
        ).drop("_list", rank_col)
        num_buckets //= _LISTS_PER_MERGE
    return top_per_group(df, keys, order, limit, rank_col)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Stage `df` and add a 1-based row number by `order`. Partitions sort independently; only sizes are collected."""
    sorted_df = stage(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    return sorted_df.withColumn(
        output_col, lit(offsets)[partition_id] + col(output_col) % 2**_ROW_BITS
    )


def _rows_before(
    partition_by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Previous:
    """The nearest non-null value in a preceding row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def scan(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(_rows_before(partition_by, order))

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return coalesce(current_slice, other_slices)


class Next(Previous):
    """The nearest non-null value in a following row."""

    def summarize(self, sort_key: Column) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), sort_key))

    def scan(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _rows_before(partition_by, [desc(name) for name in order])
        )


@dataclass(frozen=True)
class SumBefore:
    """The running sum of all preceding rows; 0 for the first row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def scan(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        return coalesce(F.sum(value).over(_rows_before(partition_by, order)), lit(0))

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return current_slice + other_slices


def scan_in_order(
    df: DataFrame,
    keys: Keys,
    order: Sequence[str],
    slice_by: Column,
    **measures: Previous | SumBefore,
) -> DataFrame:
    """Add window measures partitioned by `keys` and sorted by `order`. Rows with non-null values must not tie.

    `slice_by` splits the sort order into contiguous slices, such as timestamps by day. Rows are sorted only
    within their slice. A second window over per-slice summaries carries values across slices.
    """
    keys = key_list(keys)
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    slice_key = struct(*keys, "_slice").alias("_cell")
    sliced = df.withColumn("_slice", slice_by)
    carry_cols = {name: f"_carried_{name}" for name in measures}
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *[
            measure.summarize(struct(*order)).alias(name)
            for name, measure in measures.items()
        ]
    )
    carry_df = summaries.select(
        slice_key,
        *[
            measure.scan(col(name), keys, ["_slice"]).alias(carry_cols[name])
            for name, measure in measures.items()
        ],
    )
    measure_exprs = {
        name: measure.combine(
            measure.scan(measure.value, ["_cell"], order), col(carry_cols[name])
        )
        for name, measure in measures.items()
    }
    joined = join_on_keys(sliced.select("*", slice_key), carry_df, "_cell", "left")
    return joined.withColumns(measure_exprs).drop(
        "_slice", "_cell", *carry_cols.values()
    )


def scan_in_ranges(
    df: DataFrame, keys: Keys, order: Sequence[str], **measures: Previous | SumBefore
) -> DataFrame:
    """Run `scan_in_order` on values of unknown distribution, using similarly sized range partitions as slices.

    `df` is read twice and should be materialized. Spark samples the range boundaries, which does not affect results.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *key_list(keys), *order
    )
    sliced = stage(partitioned.withColumn("_range", spark_partition_id()))
    return scan_in_order(sliced, keys, order, col("_range"), **measures).drop("_range")


def time_slice(timestamp: Column) -> Column:
    """Return a timestamp's slice. Microsecond precision bounds the distinct timestamps per slice, even in a burst."""
    return floor(epoch_seconds(timestamp) / _SECONDS_PER_SLICE)


def _as_of_in_one_window(
    events: DataFrame, states: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    timeline = events.withColumn("_is_asked", lit(True)).unionByName(
        states, allowMissingColumns=True
    )
    latest_state = last(state_col, ignorenulls=True).over(
        _rows_before([key], [time_col, "_is_asked"])
    )
    has_key_and_time = col(key).isNotNull() & col(time_col).isNotNull()
    return (
        timeline.withColumn(state_col, when(has_key_and_time, latest_state))
        .filter("_is_asked")
        .drop("_is_asked")
    )


def _as_of_in_slices(
    events: DataFrame, states: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    event_times = (
        events.select(key, time_col).distinct().withColumn("_is_asked", lit(True))
    )
    state_changes = states.select(
        key, time_col, lit(False).alias("_is_asked"), col(state_col).alias("_state")
    )
    timeline = stage(event_times.unionByName(state_changes, allowMissingColumns=True))
    measures = {state_col: Previous(col("_state"))}
    filled = scan_in_order(
        timeline, key, [time_col, "_is_asked"], time_slice(col(time_col)), **measures
    )
    return skew_join(
        events,
        stage(filled.filter("_is_asked").select(key, time_col, state_col)),
        [key, time_col],
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest `state_col` value for its key at or before the event time; null if none.

    `states` must have at most one row per key and time. Both sides are unioned into one timeline and scanned once,
    avoiding a per-key Cartesian product of events and states. Non-skewed keys need a single shuffle, and only hot
    keys are split into time slices. `probe` represents the key distribution of both sides; see `skew_join`.
    """
    states = states.select(key, time_col, state_col)
    probe = events.select(key).union(states.select(key)) if probe is None else probe
    if is_small(probe) or not (hot_keys := hot_key_salt_counts(probe, key)):
        return _as_of_in_one_window(events, states, key, time_col, state_col)
    is_hot = xxhash64(col(key).cast(probe.schema[key].dataType)).isin(*hot_keys)
    non_skewed = _as_of_in_one_window(
        events.filter(~is_hot), states.filter(~is_hot), key, time_col, state_col
    )
    return non_skewed.unionByName(
        _as_of_in_slices(
            stage(events.filter(is_hot)),
            states.filter(is_hot),
            key,
            time_col,
            state_col,
        )
    )


def quantile_scores(df: DataFrame, num_quantiles: int, **measures: Column) -> DataFrame:
    """Score each row from 1 to `num_quantiles` on integer measures, by the fraction of rows with a smaller value.

    Only distinct values are ranked, in slices of bounded size. This yields the exact lower bound of each score,
    and rows are scored against those few thresholds. `df` is read several times and should be materialized.
    """
    row_count = df.count()
    values = df.select(
        *[
            measure.cast("decimal(30,0)").alias(name)
            for name, measure in measures.items()
        ]
    )
    counts = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = scan_in_order(
        counts,
        "measure",
        ["value"],
        floor(col("value") / _VALUES_PER_SLICE),
        smaller=SumBefore(col("count")),
    )
    bucketed = ranked.withColumn(
        "step", expr(f"smaller * {num_quantiles} div {max(row_count, 1)}")
    )
    thresholds = bucketed.groupBy("measure", "step").agg(F.min("value")).collect()
    scores = dict.fromkeys(measures, lit(1))
    for name, bucket, lower_bound in sorted(thresholds):
        scores[name] = when(measures[name] >= lower_bound, bucket + 1).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
