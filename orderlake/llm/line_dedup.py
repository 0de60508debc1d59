"""Line-level deduplication: remove later occurrences of runs of lines, using a suffix array over line ids.

A unique line cannot be part of a repeated run, so only duplicate lines are assigned an id. Suffixes that start with the
same run are adjacent in the suffix array, and the longest common prefix (LCP) values give each suffix's longest match
with an earlier one. All sorting and scanning is done on slices of distinct suffixes, so even a run shared by a third of
all documents is a single row at that stage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    getbit,
    greatest,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.documents import (
    WORD_PATTERN,
    document_key,
    document_sort_key,
    select_ids_and_texts,
)
from orderlake.llm.suffix_array import SLICE_BITS, suffix_array
from orderlake.operators.frames import union_all
from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage


def _extract_lines(texts: DataFrame) -> DataFrame:
    """Explode each distinct document into its lines that contain a word, with their digests and lengths.

    `position` is the index among these lines, and `line` is the index among all of the document's lines.
    """

    def build_line_metadata(line: Column, index: Column) -> Column:
        digest = xxhash64(line).alias("hash"), F.hash(line).alias("check")
        return when(
            line.rlike(WORD_PATTERN),
            struct(index.alias("line"), *digest, length(line).alias("chars")),
        )

    lines = array_compact(transform(split("text", "\n"), build_line_metadata))
    documents = texts.select(
        document_key().alias("key"), lines.alias("lines")
    ).dropDuplicates(["key"])
    numbered = documents.withColumn("sequence", monotonically_increasing_id())
    exploded = numbered.select(
        "key.*", "sequence", posexplode("lines").alias("position", "described")
    )
    return exploded.select("doc_id", "text_hash", "sequence", "position", "described.*")


def _repeated_lines(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return duplicate lines with their id (`symbol`) and the minimum line count of a run starting there (`needs`)."""
    counts = lines.groupBy("hash", "check").count().filter("count > 1")
    line_ids = stage(
        counts.select("hash", "check", monotonically_increasing_id().alias("symbol"))
    )
    repeated = skew_join(lines, line_ids, ["hash", "check"], "inner")
    doc_window = Window.partitionBy("sequence").orderBy("position")
    char_totals = [
        F.sum("chars").over(doc_window.rangeBetween(0, offset))
        for offset in range(min_lines - 1)
    ]
    min_run = coalesce(
        *[
            when(total >= min_chars, count)
            for count, total in enumerate(char_totals, 1)
        ],
        lit(min_lines)
    )
    return repeated.select(
        "doc_id",
        "text_hash",
        "sequence",
        "position",
        "line",
        "symbol",
        min_run.alias("needs"),
    )


def _merge_halves(entries: DataFrame, bit: int) -> DataFrame:
    """Merge the rank blocks that differ in `bit`, extending each `run` using earlier entries from the other half.

    `lcp` is an entry's common prefix length, in lines, with the last entry before its block. `to_end` is its common
    prefix length with the last entry in its block.
    """
    block_window = Window.partitionBy("block", "slice").orderBy("earliest")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_block = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_upper = getbit("rank", lit(bit)) == 1
    lower_lcp = when(~is_upper, col("lcp"))
    upper_lcp = when(is_upper, col("lcp"))
    best_lower = F.max(when(~is_upper, col("to_end"))).over(preceding)
    best_upper = F.max(upper_lcp).over(preceding)
    best_other = coalesce(when(is_upper, best_lower).otherwise(best_upper), lit(0))
    return entries.withColumn("block", shiftright("rank", bit + 1)).withColumns(
        {
            "run": greatest("run", least(coalesce(upper_lcp, "to_end"), best_other)),
            "lcp": least("lcp", when(is_upper, F.min(lower_lcp).over(full_block))),
            "to_end": least(
                "to_end", when(~is_upper, F.min(upper_lcp).over(full_block))
            ),
        }
    )


def _longest_earlier_runs(entries: DataFrame) -> DataFrame:
    """Return the longest `run` each `rank` shares with an earlier occurrence. Ranks with a run of 0 may be omitted.

    Rank blocks double in size until one covers all ranks. After each shuffle, an entry is resolved and skips later
    rounds if its run is at least as long as any possible match outside its block. A block retains at most two
    unresolved entries per length, regardless of frequency.
    """
    rank_bits = (entries.agg(F.max("rank")).first()[0] or 1).bit_length()
    next_lcp = lead("lcp", default=1).over(Window.partitionBy("slice").orderBy("rank"))
    is_resolved = col("run") >= greatest("lcp", "to_end")
    unresolved = entries.selectExpr(
        "rank", "earliest", "lcp", "length AS to_end", "0 AS run"
    )
    resolved = []
    for start_bit in range(0, rank_bits, SLICE_BITS):
        rows = unresolved.withColumn(
            "slice", shiftright("rank", min(start_bit + SLICE_BITS, rank_bits))
        )
        if start_bit == 0:
            rows = (
                rows.withColumn("next_lcp", next_lcp)
                .filter("lcp > 0 OR next_lcp > 0")
                .drop("next_lcp")
            )
        for bit in range(start_bit, min(start_bit + SLICE_BITS, rank_bits)):
            rows = _merge_halves(rows, bit)
        merged = stage(rows)
        resolved.append(merged.filter(is_resolved))
        unresolved = merged.filter(~is_resolved)
    return union_all([*resolved, unresolved]).select("rank", "run")


def _lines_to_remove(repeated: DataFrame) -> DataFrame:
    suffix_index = suffix_array(repeated.select("sequence", "position", "symbol"))
    location = struct(document_sort_key().alias("document"), "position")
    suffixes = stage(
        repeated.join(suffix_index.suffixes, ["sequence", "position"]).drop(
            "sequence", "symbol"
        )
    )
    entries = stage(
        suffix_index.entries.join(
            suffixes.groupBy("rank").agg(F.min(location).alias("earliest")), "rank"
        )
    )
    matches = skew_join(
        suffixes,
        stage(entries.join(_longest_earlier_runs(entries), "rank", "left")),
        "rank",
    )
    match_length = when(location > col("earliest"), col("length")).otherwise(col("run"))
    key = struct("doc_id", "text_hash").alias("key")
    run = when(match_length >= col("needs"), match_length)
    max_run_end = F.max(col("position") + col("run")).over(
        Window.partitionBy("key").orderBy("position")
    )
    marked = matches.select(key, "position", "line", run.alias("run")).withColumn(
        "until", max_run_end
    )
    duplicates = marked.filter("position < until").groupBy("key")
    return duplicates.agg(
        sort_array(collect_list("line")).alias("removed"),
        F.max("run").alias("longest_run"),
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 60
) -> DataFrame:
    """Remove each qualifying run of lines that also occurs earlier, up to its longest match with an earlier occurrence.

    A run qualifies once it has `min_lines` lines or `min_chars` characters. By default every run qualifies, so only the
    first occurrence of a line is kept. Occurrences are ordered by document id, then by position in the document. Lines
    are split on line feeds and compared by 96-bit digests, without normalization. Lines without a word are ignored
    when matching and are always kept.

    For each input row, returns `doc_id`, the remaining `text`, the original line count `n_lines`, the zero-based
    indices `removed_lines`, and the `longest_run` removed. A null text is treated as empty and has one line. Null ids
    sort last, and texts that share an id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored. Texts and lines are never truncated, and an empty
    corpus returns no rows.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    texts = select_ids_and_texts(docs)
    deletions = stage(
        _lines_to_remove(
            stage(_repeated_lines(stage(_extract_lines(texts)), min_lines, min_chars))
        )
    )
    joined = texts.withColumn("key", document_key()).join(deletions, "key", "left")
    with_lines = joined.withColumns(
        {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return with_lines.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        col("removed").alias("removed_lines"),
        coalesce("longest_run", lit(0)).cast("long").alias("longest_run"),
    )
