"""Weighted mixing of a corpus's sources into shuffled shards.

Each source's documents are shuffled, and that order is repeated until the source reaches its target. The resulting
stream is split into blocks of equal word count, the splitting tree assigns the blocks to shards, and documents are
shuffled within each shard. All randomness comes from row hashes, so the mix is deterministic across reruns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_extract,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderlake.llm.documents import (
    WORD_PATTERN,
    wrap_rows,
    document_key,
    first_per_key,
    text_or_empty,
)
from orderlake.llm.splitting_tree import assign_blocks_to_shards
from orderlake.operators.joins import skew_join
from orderlake.operators.ordered import SumBefore, scan_in_order, top_per_group
from orderlake.sources.scratch import stage

# Larger than the row count of any single file.
_ROWS_PER_FILE = 2**40


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class Mix:
    """A mixing plan for `docs`. `placed` has one row per input row, and `draws` has one row per sampled copy."""

    docs: DataFrame
    placed: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, its source's `source_size` and `target`, the sampled word count
        (`taken`), its `source`, and the `shards` its copies are assigned to."""
        doc_shards = self.draws.groupBy("stream", "before").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce(when(col("size") > 0, col("shards")), array())
        joined = skew_join(self.placed, doc_shards, ["stream", "before"]).withColumn(
            "shards", shards
        )
        sampled_words = (col("size") * F.size("shards")).alias("taken")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "shards",
        )

    def rows(self) -> DataFrame:
        """Return the input rows, once per sampled copy. Each partition is one shard, in shuffled order."""
        deduplicated = first_per_key(wrap_rows(self.docs, key=document_key("source")))
        sampled = deduplicated.join(self.draws.select("key", "shard", "order"), "key")
        return (
            sampled.repartitionById(self.shards, col("shard"))
            .sortWithinPartitions("order")
            .select("row.*")
        )


def with_shard_positions(stored_mix: DataFrame) -> DataFrame:
    """Add `shard` and `shard_row` (the sort order within the shard) to a mix read back from Parquet.

    Spark puts the partition id of `Mix.rows` in each file name, so neither column has to be stored. Any other DataFrame
    is staged first, and its partitions are treated as shards. Existing columns with these names are overwritten.
    """
    try:
        metadata = stored_mix.metadataColumn("_metadata")
    except AnalysisException:
        return with_shard_positions(stage(stored_mix))
    shard, file_index = (
        regexp_extract(metadata["file_name"], pattern, 1)
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    )
    shard, file_index = (
        coalesce(digits.try_cast("int"), lit(0)) for digits in (shard, file_index)
    )
    return stored_mix.withColumns(
        {
            "shard": shard,
            "shard_row": file_index * _ROWS_PER_FILE + metadata["row_index"],
        }
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count. The window functions run over only one row per source.

    Sources reach their caps in order of cap / weight. Assuming all sources before a given one are capped, the others
    split the remaining budget at some rate per unit of weight. The actual rate is the maximum of these candidates.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = sources.withColumns(
        {"weight": greatest(weight, lit(0.0)), "cap": max_epochs * col("source_size")}
    )
    by_cap_ratio = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    all_sources = by_cap_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum("cap").over(by_cap_ratio) - col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(try_divide("cap", "weight").desc_nulls_first(), desc("source"))
    )
    with_rates = sources.withColumn(
        "rate",
        try_divide(
            fraction * F.sum("source_size").over(all_sources) - capped_words,
            uncapped_weight,
        ),
    )
    target = least(
        "cap", coalesce(col("weight") * F.max("rate").over(all_sources), lit(0.0))
    )
    with_targets = with_rates.withColumns(
        {"target": target, "stream": row_number().over(by_cap_ratio)}
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return with_targets.select(
        "source",
        "stream",
        "source_size",
        "source_rows",
        "target",
        epochs.alias("epochs"),
    )


def _shuffle_with_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle each source and compute each row's word offset (`before`).

    A source with n rows is sorted in about sqrt(n) slices.
    """
    rows = skew_join(doc_sizes, sources, "source", "inner", nulls_match=True)
    shuffled = rows.withColumn("draw", xxhash64("key", lit(seed)))
    slice_id = expr("shiftright(draw, 63 - int(log2(source_rows) / 2))")
    doc_offsets = scan_in_order(
        shuffled, "stream", ["draw"], slice_id, before=SumBefore(col("size"))
    )
    return doc_offsets.drop("source", "source_rows", "draw")


def _fill_remaining_budget() -> Column:
    """Greedily fill a stream from `filled` to `rest` words using `sizes`, the unused document counts by descending size.

    Takes as many documents of each size as fit, then adds the smallest remaining one if that gets closer to the target.
    """

    def add_documents(state: Column, size: Column, count: Column) -> Column:
        selection = struct(
            size.alias("size"),
            count.alias("count"),
            state["filled"].alias("first_start"),
        )
        selections = when(count > 0, array_append(state["picks"], selection)).otherwise(
            state["picks"]
        )
        return state.withField("picks", selections).withField(
            "filled", state["filled"] + size * count
        )

    def merge(state: Column, size_group: Column) -> Column:
        count = least(
            size_group["count"],
            floor((col("rest") - state["filled"]) / size_group["size"]),
        )
        min_unused_size = when(
            count < size_group["count"], size_group["size"]
        ).otherwise(state["left_over"])
        return add_documents(state, size_group["size"], count).withField(
            "left_over", min_unused_size
        )

    def finish(state: Column) -> Column:
        is_closer = coalesce(
            state["left_over"] < 2 * (col("rest") - state["filled"]), lit(False)
        )
        return add_documents(state, state["left_over"], is_closer.cast("long"))

    no_selections = (
        array()
        .cast("array<struct<size: long, count: long, first_start: long>>")
        .alias("picks")
    )
    return aggregate(
        "sizes",
        struct("filled", no_selections, lit(None).cast("long").alias("left_over")),
        merge,
        finish,
    )


def _plan_last_epochs(rows: DataFrame) -> DataFrame:
    """Plan each stream's last epoch: the word budget filled in shuffled order (`room`) and the extra `picks` after it.

    A long document at the cutoff can leave a gap that all later documents together cannot fill. A second plan therefore
    stops early enough for that document to fit, and the plan closer to the target is used. A source with n words has
    at most sqrt(2n) distinct document sizes.
    """
    cutoff_docs = rows.filter("before <= rest AND before + size > rest")
    budgets = stage(
        cutoff_docs.selectExpr(
            "stream",
            "explode(array_distinct(array(rest, greatest(rest - size, 0)))) AS room",
        )
    )
    unused_docs = skew_join(rows, budgets, "stream", "inner").filter(
        "before + size > room"
    )
    by_size = unused_docs.groupBy("stream", "rest", "room", "size").agg(
        F.count("*").alias("count"), F.min("before")
    )
    sizes = sort_array(collect_list(struct("size", "count")), asc=False)
    candidates = by_size.groupBy("stream", "rest", "room").agg(
        sizes.alias("sizes"), F.min("min(before)").alias("filled")
    )
    best_plan = min_by(
        struct("room", "plan.picks"), expr("struct(abs(rest - plan.filled), -room)")
    ).alias("best")
    return (
        candidates.withColumn("plan", _fill_remaining_budget())
        .groupBy("stream")
        .agg(best_plan)
        .select("stream", "best.*")
    )


def _expand_copies(doc_offsets: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with its `epoch` and its `start` offset in its source's stream."""
    rows = doc_offsets.filter("size > 0").withColumn(
        "rest", expr("greatest(target - epochs * source_size, 0)")
    )
    plans = stage(_plan_last_epochs(rows))
    rows = skew_join(rows, plans.drop("picks"), "stream").withColumn(
        "fits", expr("before + size <= room")
    )
    num_copies = col("epochs") + col("fits").cast("int")
    base_copies = rows.filter(num_copies > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_copies - 1))
    )

    by_size = plans.select("stream", inline("picks")).groupBy("stream", "size")
    size_quotas = stage(
        by_size.agg(
            F.sum("count").alias("count"), F.min("first_start").alias("first_start")
        )
    )
    candidates = skew_join(
        rows.filter("NOT fits"),
        size_quotas,
        ["stream", "size"],
        "inner",
        probe=doc_offsets,
    )
    ranked = top_per_group(
        candidates,
        ["stream", "size"],
        ["before"],
        size_quotas.agg(F.max("count")).first()[0] or 1,
        "turn",
    )
    extra_copies = ranked.filter("turn <= count").selectExpr(
        "*", "epochs AS epoch", "first_start + (turn - 1) * size AS at"
    )
    sampled = base_copies.withColumn("at", col("before")).unionByName(
        extra_copies, allowMissingColumns=True
    )
    return sampled.selectExpr(
        "key", "stream", "before", "epoch", "epoch * source_size + at AS start"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 2**22,
    block_words: int = 2**13,
    min_shards: int = 8,
    seed: int = 0,
) -> Mix:
    """Plan a mix with `fraction` times the word count of `docs`, sampling each `source` according to its `weight`.

    `weight` is an expression over `source` and `source_size`, such as `fixed_weights` or a power of the size. Each
    source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight. Documents are
    never split or truncated, and copy counts within a source differ by at most one. A source deviates from its target
    by less than the size of the smallest document excluded from its last epoch.

    A null source is treated as a separate source, and a null or negative weight as 0. A null text or one without words
    is never sampled. Duplicate rows and null ids are treated as ordinary rows. Rows with the same id, text and source
    are interchangeable; their other columns are taken from one of them. An empty corpus returns an empty mix.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stage(
        docs.select(
            document_key("source").alias("key"), word_count.alias("size")
        ).select("*", "key.source")
    )
    sources = stage(_compute_source_targets(doc_sizes, weight, fraction, max_epochs))
    doc_offsets = stage(_shuffle_with_offsets(doc_sizes, sources, seed))
    num_shards = max(
        min_shards,
        math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / shard_words),
    )
    block_shards = stage(
        assign_blocks_to_shards(
            sources.withColumn("quota", ceil(col("target") / block_words)),
            num_shards,
            seed,
        )
    )
    samples = (
        _expand_copies(doc_offsets)
        .withColumn("block", expr(f"start div {block_words}"))
        .join(block_shards, ["stream", "block"])
    )
    sort_key = xxhash64("stream", "before", "epoch", lit(seed)).alias("order")
    return Mix(
        docs,
        doc_offsets,
        samples.select("key", "stream", "before", "shard", sort_key),
        num_shards,
    )
