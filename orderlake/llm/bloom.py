"""A blocked Bloom filter for detecting hashes that may be duplicates.

Each hash sets a few bits in one 64-bit word. Two filters track the bits set at least once and at least twice.
Both merge losslessly, so each task builds partial filters and word ranges are merged in parallel. Only the second
filter is collected to the driver, after being folded to fit a size limit that does not depend on the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from orderlake.llm.arrays import (
    pack_ragged,
    offsets_to_row_indices,
    run_length_offsets,
    unpack_ragged,
)
from orderlake.llm.words import mix64

_HASHES_PER_WORD = 2
_BITS_PER_HASH = 6
_WORDS_PER_RANGE = 1 << 18
_FILTER_SCHEMA = "part int, words binary, seen binary, twice binary"


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    shifted_hashes = mix64(hashes)[:, None] >> np.arange(
        0, 6 * _BITS_PER_HASH, 6, dtype=np.uint64
    )
    return np.bitwise_or.reduce(
        np.uint64(1) << (shifted_hashes & np.uint64(63)), axis=1
    )


def _word_indices(hashes: np.ndarray, word_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - word_bits)).view(np.int64)


def _merge_words(
    words: np.ndarray, seen: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same word index pairwise until one entry per word remains."""
    order = np.argsort(words)
    words = words[order]
    seen = seen[order]
    twice = twice[order]
    while len(run_offsets := run_length_offsets(words)) <= len(words):
        is_right = (
            np.arange(len(words)) - run_offsets[offsets_to_row_indices(run_offsets)]
        ) % 2 == 1
        right_idx = np.flatnonzero(is_right)
        twice[right_idx - 1] |= twice[right_idx] | (
            seen[right_idx - 1] & seen[right_idx]
        )
        seen[right_idx - 1] |= seen[right_idx]
        words = words[~is_right]
        seen = seen[~is_right]
        twice = twice[~is_right]
    return words, seen, twice


def _build_duplicate_filter(
    hashes: DataFrame, word_bits: int, folded_bits: int
) -> np.ndarray:
    partition_bits = min(folded_bits, (2**word_bits // _WORDS_PER_RANGE).bit_length())
    partition_size = 2 ** (folded_bits - partition_bits)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy().view(np.uint64)
            words, seen, twice = _merge_words(
                _word_indices(values, word_bits),
                _bit_masks(values),
                np.zeros_like(values),
            )
            partition_ids = words >> (word_bits - partition_bits)
            offsets = run_length_offsets(partition_ids)
            packed = {
                "words": pack_ragged(words, offsets),
                "seen": pack_ragged(seen, offsets),
                "twice": pack_ragged(twice, offsets),
            }
            yield pa.record_batch(
                {"part": partition_ids[offsets[:-1]].astype(np.int32), **packed}
            )

    def merge_and_fold(filters: pa.Table) -> pa.Table:
        words, _, twice = _merge_words(
            *[
                unpack_ragged(filters[name], np.uint64)[0]
                for name in ("words", "seen", "twice")
            ]
        )
        folded = np.zeros(partition_size, np.uint64)
        np.bitwise_or.at(
            folded,
            (words.view(np.int64) >> (word_bits - folded_bits)) % partition_size,
            twice,
        )
        return pa.table(
            {
                "part": filters["part"][:1],
                "twice": pack_ragged(folded, [0, partition_size]),
            }
        )

    partitions = (
        hashes.mapInArrow(build_partial_filters, _FILTER_SCHEMA)
        .groupBy("part")
        .applyInArrow(merge_and_fold, "part int, twice binary")
    )
    folded = np.zeros((2**partition_bits, partition_size), np.uint64)
    for partition_id, twice in partitions.collect():
        folded[partition_id] = np.frombuffer(twice, np.uint64)
    return folded.ravel()


def possibly_repeated(rows: DataFrame, hash_col: Column, max_bytes: int) -> Column:
    """Scan a 64-bit hash column and return a predicate that matches every row with a duplicate hash.

    The broadcast filter uses at most `max_bytes`. False positives are possible, and become more frequent as that
    limit shrinks relative to the row count.
    """
    word_bits = max(1, (rows.count() // _HASHES_PER_WORD).bit_length())
    folded_bits = max(1, min(word_bits, (max_bytes // 8).bit_length() - 1))
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(rows.select(hash_col), word_bits, folded_bits)
    )

    @arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy().view(np.uint64)
        return pa.array(
            _bit_masks(values)
            & ~broadcast_filter.value[_word_indices(values, folded_bits)]
            == 0
        )

    return might_be_duplicate(hash_col)
