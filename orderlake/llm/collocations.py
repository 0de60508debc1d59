"""Collocation extraction per language.

The texts are scanned once and encoded as blocks of word ids, assigned by descending frequency. Adjacent id pairs are
counted in `pair_tiles`. Frequent pairs are then ranked and assigned ids of their own, so that two adjacent n-grams,
which overlap in n - 1 words, form an (n + 1)-gram. An n-gram is never more frequent than its parts, so each iteration
prunes the positions that cannot start a frequent one, and all counts are exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
)

from orderlake.llm.arrays import (
    SLICE_BYTES,
    ArrowColumn,
    to_ragged_bytes,
    lengths_to_offsets,
    pack_ragged,
    tune_allocator,
    slice_task_batches,
)
from orderlake.llm.documents import text_or_empty
from orderlake.llm.frequency_ranks import KeyKind, Ranking, rank_by_frequency
from orderlake.llm.pair_tiles import (
    MAX_ID,
    TILE_SIZE,
    encode_pair_addresses,
    count_pairs,
    decode_pair_address,
)
from orderlake.llm.parcels import deserialize_tables, opened, serialize_table
from orderlake.llm.words import mix64, span_fingerprints
from orderlake.operators.frames import union_all
from orderlake.operators.joins import skew_join
from orderlake.operators.ordered import top_per_large_group
from orderlake.sources.scratch import stage

UNKNOWN_LANGUAGE = "und"
# Maximum score, reached when the parts of a phrase only ever occur together.
FULL_SCORE = 1_000_000

# Bytes that end a phrase, and bytes that only separate words within one.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_SEPARATORS = b" \t"

# A block's `sequence` holds one number per word or phrase in text order, with 0 marking a phrase boundary.
_BLOCK_SCHEMA = "sequence binary, tally binary, entries long"


def _word_hashes(keys: ArrowColumn) -> np.ndarray:
    data, offsets = to_ragged_bytes(keys)
    return span_fingerprints(data, offsets[:-1], offsets[1:])


def _sum_word_counts(rows: pa.Table) -> pa.Table:
    totals = rows.group_by("key", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"key": totals["key"], "count": totals["count_sum"]})


def _tile_row_hashes(addresses: ArrowColumn) -> np.ndarray:
    """Hash pair addresses by tile row, so that a hot tile is spread across many nodes."""
    return mix64(addresses.to_numpy().view(np.uint64) // np.uint64(TILE_SIZE))


def _sum_pair_counts(rows: pa.Table) -> pa.Table:
    return pa.table(
        list(count_pairs(rows["key"].to_numpy(), rows["count"].to_numpy())),
        ["key", "count"],
    )


# Words are keyed by "<word> <language>", and pairs by their address.
_WORD_KEY_KIND = KeyKind("string", _word_hashes, _sum_word_counts, is_long=True)
_PAIR_KEY_KIND = KeyKind("long", _tile_row_hashes, _sum_pair_counts)


def _serialize_block(
    sequence: np.ndarray, keys: pa.Array | np.ndarray, counts: np.ndarray
) -> dict[str, list]:
    return {
        "sequence": [serialize_table(pa.table({"number": sequence}))],
        "tally": [serialize_table(pa.table({"key": keys, "count": counts}))],
        "entries": [len(counts)],
    }


def _tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize texts into one block with per-language word totals. Words are encoded as 1-based `tally` indices."""
    data, text_offsets = to_ragged_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(batch["text"]), "", "\n")
    )
    is_delimiter, is_separator = (
        np.isin(np.arange(256), list(chars))[data]
        for chars in (_PHRASE_DELIMITERS, _WORD_SEPARATORS)
    )
    in_word = ~(is_delimiter | is_separator)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = pc.dictionary_encode(
        pack_ragged(data[in_word], lengths_to_offsets(ends - starts))
    )
    languages = pc.dictionary_encode(batch["lang"])
    word_lang_ids = np.repeat(
        languages.indices.to_numpy(), np.diff(np.searchsorted(starts, text_offsets))
    )
    entries = pc.dictionary_encode(
        pa.array(words.indices.to_numpy().astype(np.int64) << 32 | word_lang_ids)
    )
    # Sort by descending frequency so that most indices are small and compress well.
    count_order = np.argsort(-np.bincount(entries.indices.to_numpy()), kind="stable")
    codes = entries.dictionary.to_numpy()[count_order]
    indices = np.argsort(count_order)[entries.indices.to_numpy()]
    word_strings = words.dictionary.cast(pa.string()).take(codes >> 32)
    keys = pc.binary_join_element_wise(
        word_strings, languages.dictionary.take(codes & 0xFFFFFFFF), " "
    )

    is_token_start = is_delimiter.copy()
    is_token_start[starts] = True
    is_word = in_word[is_token_start]
    sequence = np.zeros(len(is_word), np.uint32)
    sequence[is_word] = indices + 1
    totals = [
        {"lang": lang, "n": n}
        for lang, n in zip(languages.dictionary.to_pylist(), np.bincount(word_lang_ids))
    ]
    lang_totals = pa.array(
        [totals], pa.list_(pa.struct({"lang": pa.string(), "n": pa.int64()}))
    )
    return pa.record_batch(
        {
            **_serialize_block(sequence, keys, np.bincount(indices)),
            "languages": lang_totals,
        }
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            _tokenize_batch, slice_task_batches(batches, "text", block_bytes)
        )

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    blocks = texts.mapInArrow(
        tokenize_partition,
        f"{_BLOCK_SCHEMA}, languages array<struct<lang: string, n: long>>",
    )
    return stage(blocks.withColumn("block", monotonically_increasing_id()))


def _word_ids(block: pa.Table, ids: pa.Table) -> np.ndarray:
    local_ids = opened(block["sequence"][0])["number"].to_numpy()
    local_to_global = np.zeros(local_ids.max() + 1, np.uint32)
    local_to_global[ids["slot"].to_numpy() + 1] = ids["id"].to_numpy()
    return local_to_global[local_ids]


def _neighbours(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and address of each pair of adjacent nonzero ids."""
    starts = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    return starts, encode_pair_addresses(sequence[starts], sequence[starts + 1])


def _pair_ids(block: pa.Table, ids: pa.Table) -> np.ndarray:
    prev_sequence = opened(block["sequence"][0])["number"].to_numpy()
    starts, addresses = _neighbours(prev_sequence)
    sequence = np.zeros_like(prev_sequence)
    match_indices = pc.index_in(pa.array(addresses), ids["key"].combine_chunks())
    sequence[starts] = ids["id"].take(match_indices).fill_null(0).to_numpy()
    return sequence


def _build_pair_blocks(
    blocks: DataFrame,
    ranking: Ranking,
    map_ids: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Re-encode each block with the ids from `ranking`, drop isolated ids, and count adjacent pairs."""
    if ranking.frequent.count() > MAX_ID:
        raise ValueError(
            f"more than {MAX_ID} phrases of one length are frequent; raise min_count"
        )

    def count_block_pairs(block: pa.Table, id_payloads: pa.Table) -> pa.Table:
        tune_allocator()
        sequence = (
            map_ids(block, deserialize_tables(id_payloads["parcel"]))
            if id_payloads.num_rows
            else np.zeros(1, np.uint32)
        )
        starts, addresses = _neighbours(sequence)
        keep_mask = np.zeros(len(sequence), bool)
        keep_mask[starts] = keep_mask[starts + 1] = keep_mask[starts + 2] = True
        return pa.table(
            {
                **_serialize_block(sequence[keep_mask], *count_pairs(addresses)),
                "block": block["block"],
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(ranking.by_block.groupBy("block"))
    return stage(
        cogrouped.applyInArrow(
            count_block_pairs, f"{_BLOCK_SCHEMA}, block long"
        ).filter("entries > 0")
    )


def _decode_words(frequent: DataFrame) -> DataFrame:
    word, lang = (split("key", " ", 2)[part] for part in (0, 1))
    counts = array("count")
    return frequent.withColumns(
        {
            "lang": lang,
            "phrase": word,
            "last_word": word,
            "heads": counts,
            "tails": counts,
        }
    )


def _decode_pairs(frequent: DataFrame, subphrases: DataFrame) -> DataFrame:
    left, right = decode_pair_address(col("key"))
    pairs = frequent.select("id", "count", left.alias("left"), right.alias("right"))
    with_prefix = skew_join(
        pairs,
        subphrases.selectExpr("id AS left", "lang", "phrase", "heads"),
        "left",
        "inner",
    )
    with_suffix = skew_join(
        with_prefix,
        subphrases.selectExpr("id AS right", "last_word", "tails"),
        "right",
        "inner",
        probe=pairs,
    )
    phrase_columns = {
        "phrase": concat_ws(" ", "phrase", "last_word"),
        "heads": array_append("heads", col("count")),
        "tails": array_prepend("tails", col("count")),
    }
    return stage(with_suffix.withColumns(phrase_columns))


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return every `phrase` of 2 to `max_words` words that occurs at least `min_count` times within one `lang`.

    Texts are ASCII-lowercased and split at `.,;:!?` and line breaks, which phrases never span. Spaces and tabs separate
    words. Overlapping occurrences are all counted. Each row has the phrase's `count`, `heads` (prefix counts, shortest
    first), `tails` (suffix counts, longest first), `longer_count` (the highest count of any longer returned phrase
    that contains it, or 0) and `n` (the total word count of its language).

    A null language becomes "und" and a null text is treated as empty. Texts are never truncated, and duplicate rows
    are counted each time. Ids and other columns are ignored. An empty corpus returns no rows. `block_bytes` only
    affects performance.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase needs at least two words and one occurrence")
    word_blocks = _build_word_blocks(docs, block_bytes)
    ranking = rank_by_frequency(word_blocks, _WORD_KEY_KIND, min_count)
    by_length = {1: _decode_words(ranking.frequent)}
    blocks, map_ids = word_blocks, _word_ids
    for length in range(2, max_words + 1):
        blocks = _build_pair_blocks(
            blocks.select("block", "sequence"), ranking, map_ids
        )
        map_ids = _pair_ids
        ranking = rank_by_frequency(blocks, _PAIR_KEY_KIND, min_count)
        by_length[length] = _decode_pairs(ranking.frequent, by_length[length - 1])

    phrases = union_all(
        by_length[length].withColumn("words", lit(length))
        for length in range(2, max_words + 1)
    )
    subphrases = phrases.filter("words > 2").selectExpr(
        "words - 1 AS words", "explode(array(left, right)) AS id", "count"
    )
    longer_counts = subphrases.groupBy("words", "id").agg(
        F.max("count").alias("longer_count")
    )
    lang_totals = stage(
        word_blocks.select(inline("languages"))
        .groupBy("lang")
        .agg(F.sum("n").alias("n"))
    )
    enriched = skew_join(phrases, lang_totals, "lang", "inner").join(
        longer_counts, ["words", "id"], "left"
    )
    return enriched.select(
        "lang", "phrase", "count", "heads", "tails", "longer_count", "n"
    ).fillna({"longer_count": 0})


def _min_split_score() -> Column:
    def score_split(prefix_len: Column) -> Column:
        left = col("heads")[prefix_len - 1]
        right = col("tails")[prefix_len]
        score = call_function(
            "div", col("count").cast("decimal(20,0)") * (2 * FULL_SCORE), left + right
        )
        return struct(
            score.alias("score"),
            prefix_len.alias("words"),
            left.alias("l"),
            right.alias("r"),
        )

    return array_min(transform(F.sequence(lit(1), size("heads") - 1), score_split))


def rank_collocations(
    phrases: DataFrame, limit: int = 2000, nested_percent: int = 80
) -> DataFrame:
    """Rank the output of `find_frequent_phrases` by `score`, count and phrase, and keep the top `limit` per language.

    A phrase with count `a` can be split into two parts with counts `l` and `r`. Its score is the minimum Dice
    coefficient 2a / (l + r) over all splits, in integer parts per million, with ties going to the earliest split. A
    phrase is excluded if a longer one accounts for at least `nested_percent` percent of its occurrences.
    """
    non_nested = phrases.filter(
        100 * col("longer_count") < nested_percent * col("count")
    )
    scored = non_nested.withColumn("cut", _min_split_score()).selectExpr(
        "lang", "phrase", "count AS a", "n", "cut.*"
    )
    top_phrases = top_per_large_group(
        scored, "lang", [desc("score"), desc("a"), "phrase"], limit, "rank"
    )
    return top_phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
