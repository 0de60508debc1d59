"""An exact similarity self-join on edit distance, based on the pigeonhole principle.

If a string is split into `max_edits` + 1 segments, every string within `max_edits` of it contains one of them unchanged,
at nearly the same position. Strings are therefore indexed by segment, and the index is probed with the few substrings
that could match. See Li, Deng, Wang and Feng, "Pass-Join" (2011).

Common segments, such as "Auto Parts Ltd", create skewed buckets that are too large to compare pairwise. Two matching
strings still match once their shared segment is removed, so the remainders are split and indexed again until no heavy
buckets remain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from orderlake.operators.frames import union_all
from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage

# A bucket is split again if it would need more than this many pairwise comparisons per entry.
_COMPARISONS_PER_ENTRY = 64
# Strings too short to split can leave a bucket skewed, so it is compared in tiles of this many entries per side.
_TILE_ENTRIES = 1024


def _initial_entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Create an index entry at each string's `length`, and probe entries at that length and up to `max_edits` less."""
    length = F.length("text")
    entries = texts.withColumn("probes", explode(lit([False, True])))
    lengths = sequence(
        when(col("probes"), greatest(length - max_edits, lit(0))).otherwise(length),
        length,
    )
    return entries.withColumn("length", explode(lengths)).selectExpr(
        "*", "text AS rest", "bigint(length) AS bucket"
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per indexed or probed segment, and remove that segment from its `rest`.

    `length` is the length of `rest` on the indexed side. The matching segment can be assumed to be preceded by as many
    edits as segments, which bounds its shift from both ends. An empty first segment always matches, so no other
    segments are needed in that case.
    """
    length = col("length")
    segment = col("segment")
    rest = col("rest")
    start, end = (
        floor((segment + offset) * length / (max_edits + 1)).cast("int")
        for offset in (0, 1)
    )
    len_diff = F.length(rest) - length
    edits_after = max_edits - segment
    probe_shifts = sequence(
        greatest(-segment, len_diff - edits_after),
        least(segment, len_diff + edits_after),
    )
    segments = sequence(lit(0), when(length > max_edits, max_edits).otherwise(0))
    shifts = when(col("probes"), probe_shifts).otherwise(lit([0]))
    shifted_start = start + col("shift")
    shifted_end = end + col("shift")
    exploded = entries.withColumn("segment", explode(segments)).withColumn(
        "shift", explode(shifts)
    )
    return exploded.filter(
        (shifted_start >= 0) & (shifted_end <= F.length(rest))
    ).select(
        "id",
        "text",
        "probes",
        (length - (end - start)).alias("length"),
        concat(left(rest, shifted_start), substr(rest, shifted_end + 1)).alias("rest"),
        xxhash64("bucket", segment, substr(rest, shifted_start + 1, end - start)).alias(
            "bucket"
        ),
    )


def _with_bucket_sizes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Keep entries in buckets with candidate pairs, adding the `indexed` and `probing` counts and `is_heavy` flag."""
    sizes = entries.groupBy("bucket").agg(
        count_if(~col("probes")).alias("indexed"),
        count_if("probes").alias("probing"),
        (F.min("id") != F.max("id")).alias("is_shared"),
    )
    candidates = skew_join(
        entries,
        sizes.filter("is_shared AND indexed > 0 AND probing > 0"),
        "bucket",
        "inner",
    )
    is_heavy = expr(
        f"double(indexed) * probing > {_COMPARISONS_PER_ENTRY} * (indexed + probing)"
    )
    return stage(
        candidates.withColumn("is_heavy", is_heavy & (col("length") > max_edits))
    )


def _near_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / _TILE_ENTRIES)

    def tile(side: str, other_side: str) -> DataFrame:
        tile_id = pmod(xxhash64("id"), count_tiles(side)).alias(f"{side}_tile")
        other_tile_ids = explode(sequence(lit(0), count_tiles(other_side) - 1)).alias(
            f"{other_side}_tile"
        )
        record = struct(F.length("text").alias("length"), "id", "text").alias(side)
        return entries.filter(col("probes") == (side == "probing")).select(
            "bucket", tile_id, other_tile_ids, record
        )

    candidates = tile("indexed", "probing").join(
        tile("probing", "indexed"), ["bucket", "indexed_tile", "probing_tile"]
    )
    distance = levenshtein("indexed.text", "probing.text", max_edits)
    matches = candidates.filter((col("indexed") < col("probing")) & (distance >= 0))
    ids = "indexed.id", "probing.id"
    return matches.select(
        least(*ids).alias("id"),
        greatest(*ids).alias("partner"),
        distance.alias("distance"),
    )


def edit_distance_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct pairs `id` < `partner` whose Levenshtein `distance` is at most `max_edits`.

    `texts` must have a unique `id` and a `text`. Inserting, deleting or replacing one code point is one edit. Nulls
    never match. Identical strings are paired like any others, so deduplicate heavily repeated values first.
    """
    if max_edits < 0:
        raise ValueError("the number of edits cannot be negative")
    entries = _initial_entries(texts.select("id", "text").dropna(), max_edits)
    pair_dfs = []
    while not pair_dfs or not entries.isEmpty():
        bucketed = _with_bucket_sizes(_bucket_by_segment(entries, max_edits), max_edits)
        pair_dfs.append(_near_pairs(bucketed.filter("NOT is_heavy"), max_edits))
        entries = bucketed.filter("is_heavy").distinct()
    return union_all(pair_dfs).distinct()
