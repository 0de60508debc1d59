"""Build a suffix array and longest common prefix (LCP) array over many sequences using join-based prefix doubling.

A suffix's rank at depth d is the number of suffixes whose first d symbols sort lower. Its rank at depth 2d is derived
from that rank and the rank of the suffix d positions ahead. Each round only breaks ties, so a contiguous run shorter
than the depth has its final ranks and is excluded from later rounds. See Larsson and Sadakane, "Faster Suffix
Sorting" (2007).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from orderlake.operators.frames import union_all
from orderlake.operators.ordered import SumBefore, scan_in_order
from orderlake.operators.sizes import shuffle_partitions
from orderlake.sources.scratch import stage

# Ordered scans sort at most 2**SLICE_BITS ranks per slice.
SLICE_BITS = 14
# Tie groups larger than a slice or a partition are counted instead of sorted, unless they have at most this many rows.
_SMALL_TIE_THRESHOLD = 256
# LCP lengths are computed digit by digit in this base, with one join per digit. Must be a power of two.
_RADIX = 16


@dataclass(frozen=True)
class SuffixArray:
    """`suffixes` maps each `sequence` and `position` to its `rank`, the number of smaller suffixes.

    `entries` has one row per distinct suffix: its `rank`, its `length`, and its `lcp` with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def _with_suffix_lengths(symbols: DataFrame) -> DataFrame:
    """Add each symbol's suffix `length` and the size of its run of consecutive positions (`stretch`)."""
    run_id = col("position") - row_number().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    by_run = Window.partitionBy("sequence", "lag")
    sizes = {
        "length": F.max("position").over(by_run) - col("position") + 1,
        "stretch": count("*").over(by_run),
    }
    return symbols.withColumn("lag", run_id).withColumns(sizes).drop("lag")


def _split_by_counting(rows: DataFrame) -> DataFrame:
    """Within each `rank`, count the rows whose `next` is `smaller` or the `same`, sorting only distinct suffixes.

    Both sides of the join are plain shuffles, so adaptive query execution can split a skewed suffix across tasks.
    """
    counts = rows.groupBy("rank", "next").agg(count("*").alias("same"))
    prefix_sums = scan_in_order(
        counts,
        "rank",
        ["next"],
        shiftright("next", SLICE_BITS),
        smaller=SumBefore(col("same")),
    )
    return rows.join(prefix_sums, ["rank", "next"])


def _split_by_sorting(rows: DataFrame) -> DataFrame:
    """Compute the same counts as `_split_by_counting` in one shuffle, for tie groups too small to cause stragglers."""
    ties = Window.partitionBy("rank").orderBy("next")
    return rows.withColumns(
        {
            "smaller": rank().over(ties) - 1,
            "same": count("*").over(ties.rangeBetween(0, 0)),
        }
    )


def _store_level(refined: DataFrame) -> DataFrame:
    """Stage each suffix's new rank, `tied` count and `leads` flag (ranked first among those with its first symbol)."""
    rank_exprs = ["rank + smaller AS rank", "same AS tied", "leads"]
    return stage(
        refined.selectExpr("sequence", "position", "length", "stretch", *rank_exprs)
    )


def _double_prefix_length(
    level: DataFrame, depth: int, is_large_tie: Column, has_large_ties: bool
) -> DataFrame:
    lead_rank = lead("rank", depth).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    next_rank = when(col("length") > depth, lead_rank).otherwise(-1)
    rows = level.filter(col("stretch") >= depth).withColumn("next", next_rank)
    refined = _split_by_sorting(rows.filter(~is_large_tie))
    if has_large_ties:
        refined = refined.unionByName(_split_by_counting(rows.filter(is_large_tie)))
    return _store_level(refined.withColumn("leads", expr("leads AND smaller = 0")))


def _skip_equal_blocks(pairs: DataFrame, level: DataFrame, depth: int) -> DataFrame:
    """Extend the `lcp` of suffixes `a` and `b` by consecutive blocks of `depth` symbols that have equal ranks."""
    n_blocks = expr(f"least({_RADIX - 1}, (shorter - lcp) div {depth})")
    offsets = pairs.withColumn(
        "offset", explode(sequence(lit(0), greatest(n_blocks - 1, lit(0))))
    )
    probes = offsets.select("*", posexplode(array("a", "b")).alias("side", "start"))
    keyed = probes.selectExpr(
        "*",
        "start.sequence",
        f"int(start.position + lcp + offset * {depth}) AS position",
    )
    joined = keyed.join(
        level.selectExpr("sequence", "position", "rank AS block"),
        ["sequence", "position"],
        "left",
    )
    a_blocks, b_blocks = (
        collect_list(when(col("side") == side, struct("offset", "block")))
        for side in (0, 1)
    )
    matches = zip_with(
        sort_array(a_blocks),
        sort_array(b_blocks),
        lambda a, b: a["block"] == b["block"],
    )
    mismatch_pos = array_position(
        array_append(transform(matches, lambda x: x.eqNullSafe(True)), False), False
    )
    compared = joined.groupBy(*pairs.columns).agg(mismatch_pos.alias("unequal"))
    return compared.withColumn(
        "lcp", col("lcp") + depth * least(n_blocks, col("unequal") - 1)
    ).drop("unequal")


def _with_common_prefixes(
    entries: DataFrame, levels: dict[int, DataFrame]
) -> DataFrame:
    """Compute each entry's LCP with the previous entry, largest blocks first. Entries flagged `leads` have LCP 0."""
    previous = entries.selectExpr(
        "rank + count AS rank", "a AS b", "length AS length_before"
    )
    adjacent = entries.filter("NOT leads").join(previous, "rank")
    pairs = adjacent.selectExpr(
        "rank", "a", "b", "least(length, length_before) AS shorter", "1 AS lcp"
    )
    for depth in sorted(levels)[:: _RADIX.bit_length() - 1][::-1]:
        pairs = _skip_equal_blocks(pairs, levels[depth], depth)
    return entries.join(pairs, "rank", "left").selectExpr(
        "rank", "length", "int(coalesce(lcp, 0)) AS lcp"
    )


def suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from rows of `sequence`, `position` and an integer `symbol`.

    A suffix ends at the end of its sequence or at the first gap in positions. Symbol values should span a narrow range.
    """
    unranked = _with_suffix_lengths(symbols).withColumns(
        {"rank": lit(0), "next": col("symbol"), "leads": lit(True)}
    )
    levels = {1: _store_level(_split_by_counting(stage(unranked)))}
    n_rows, max_run_length = (
        levels[1].agg(count("*"), coalesce(F.max("stretch"), lit(0))).first()
    )
    partition_rows = max(
        n_rows // shuffle_partitions(symbols.sparkSession), _SMALL_TIE_THRESHOLD
    )
    is_large_tie = col("tied") > min(2**SLICE_BITS, partition_rows)
    has_large_ties = True
    while (depth := max(levels)) < max_run_length:
        has_large_ties = (
            has_large_ties and not levels[depth].filter(is_large_tie).isEmpty()
        )
        levels[2 * depth] = _double_prefix_length(
            levels[depth], depth, is_large_tie, has_large_ties
        )
    suffixes = union_all(
        level.filter(lit(d == depth) | (col("stretch") < d))
        for d, level in levels.items()
    )

    shared_cols = [F.min(name).alias(name) for name in ("length", "leads")]
    representative = F.min(struct("sequence", "position")).alias("a")
    entries = stage(
        suffixes.groupBy("rank").agg(
            count("*").alias("count"), *shared_cols, representative
        )
    )
    return SuffixArray(
        suffixes.select("sequence", "position", "rank"),
        _with_common_prefixes(entries, levels),
    )
