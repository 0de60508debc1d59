"""Size-aware overlap join that finds pairs of sets sharing at least two elements.

Small sets enumerate all their two-element subsets and are joined on them. Large sets would produce too many subsets, so
they scan the posting list of each of their elements and count matches per set. The size boundary between small and
large is chosen to minimize the estimated cost. See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018).
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage

log = logging.getLogger(__name__)

# Cost of shuffling one subset, relative to scanning one posting list entry.
SUBSET_COST = 30
# Posting lists are scanned in tiles of about this many entries, to spread long lists across tasks.
_TILE_ENTRIES = 256


def choose_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the largest set size to treat as small, given (max size, cost if small, cost if large) per size bucket."""

    def total_cost(boundary: int) -> float:
        return sum(
            small_cost if max_size <= boundary else large_cost
            for max_size, small_cost, large_cost in costs
        )

    return min([0, *sorted(max_size for max_size, _, _ in costs)], key=total_cost)


def _estimate_boundary(sets: DataFrame, subset_cost: float) -> int:
    size = F.size("elements").cast("long")
    bucket_costs = sets.groupBy(ceil(2 * log2(size))).agg(
        F.max(size),
        F.sum(size * (size - 1) / 2 * subset_cost),
        F.sum(col("scan_cost").cast("double")),
    )
    return choose_boundary([row[1:] for row in bucket_costs.collect()])


def _entries(sets: DataFrame, boundary: int) -> DataFrame:
    """Build each set's inverted index entries. A match on a subset key counts as two single-element matches."""
    is_small = F.size("elements") <= boundary
    set_columns = ["set", "group", "traits", F.size("elements").alias("bulk")]
    later_elements = F.slice("elements", col("at") + 2, F.size("elements"))
    pairs = (
        sets.filter(is_small)
        .select("*", posexplode("elements").alias("at", "one"))
        .select("*", explode(later_elements).alias("other"))
    )
    subset_key = xxhash64("one.element", "other.element")
    min_room = least("one.room", "other.room")
    subset_entries = pairs.select(*set_columns, subset_key, lit(2), min_room, lit(True))
    element_entries = sets.select("*", inline("elements")).select(
        *set_columns, "element", lit(1), "room", ~is_small
    )
    return subset_entries.union(element_entries).toDF(
        "set", "group", "traits", "bulk", "key", "weight", "room", "scans"
    )


def _candidate_pairs(entries: DataFrame) -> DataFrame:
    """Join each probe entry `a` to the entries `b` with the same key, a different group and a lower (size, set id).

    The largest group in a posting list gets dedicated tiles, which its own members do not scan.
    """
    join_keys = ["key", "weight"]
    group_stats = entries.groupBy(*join_keys, "group").agg(
        count("*").alias("count"), F.max("scans").alias("scans")
    )
    list_stats = group_stats.groupBy(*join_keys).agg(
        F.max(struct("count", "group")).getField("group").alias("major"),
        ceil(F.max("count") / _TILE_ENTRIES).alias("major_tiles"),
        ceil((F.sum("count") - F.max("count")) / _TILE_ENTRIES).alias("other_tiles"),
        F.max("scans").alias("is_scanned"),
    )
    with_stats = stage(
        skew_join(
            entries,
            list_stats.filter("is_scanned AND other_tiles > 0"),
            join_keys,
            "inner",
        )
    )
    in_largest_group = col("group") == col("major")
    other_tiles = col("other_tiles")
    salt = xxhash64("set")
    assigned_tile = when(
        in_largest_group, other_tiles + pmod(salt, "major_tiles")
    ).otherwise(pmod(salt, other_tiles))
    scanned_tiles = sequence(
        lit(0),
        other_tiles + when(in_largest_group, 0).otherwise(col("major_tiles")) - 1,
    )
    entry = struct("set", "group", "bulk", "room", "traits")
    probe_side = with_stats.filter("scans").select(
        *join_keys, explode(scanned_tiles).alias("tile"), entry.alias("a")
    )
    index_side = with_stats.select(
        *join_keys, assigned_tile.alias("tile"), entry.alias("b")
    )
    return probe_side.join(index_side, [*join_keys, "tile"]).filter(
        "a.group != b.group AND (a.bulk, a.set) > (b.bulk, b.set)"
    )


def overlapping_pairs(
    sets: DataFrame,
    candidate_filter: Callable[[Column, Column, Column], Column],
    subset_cost: float = SUBSET_COST,
) -> DataFrame:
    """Return (`set`, `partner`) pairs from different groups that share two or more elements and pass the filter.

    `sets` must be staged. Each row has a `set` id, its `group`, arbitrary metadata (`traits`), the `scan_cost` of its
    posting lists, and its sorted `elements`, each with a caller-defined `room` value. `candidate_filter` receives both
    sets' `traits` and the smaller of their `room` values at a shared element. At least two shared elements must pass.
    """
    boundary = _estimate_boundary(sets, subset_cost)
    log.info(
        "sets of up to %d elements list their subsets; larger ones scan inverted lists",
        boundary,
    )
    candidates = _candidate_pairs(_entries(sets, boundary))
    candidates = candidates.filter(
        candidate_filter(col("a.traits"), col("b.traits"), least("a.room", "b.room"))
    )
    overlap_counts = candidates.groupBy(
        col("a.set").alias("set"), col("b.set").alias("partner")
    ).agg(F.sum("weight").alias("n"))
    return overlap_counts.filter("n >= 2").drop("n")
