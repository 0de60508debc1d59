"""Build each document's word shingle set, pruned for use in a similarity join.

A shingle unique to one document contributes to unions but never to intersections, so it is counted but not stored.
Most documents have too many unique shingles to reach the similarity threshold with any other, and need no set at all.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from orderlake.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from orderlake.llm.census import PARTIAL_COUNTS_SCHEMA, DocumentBlocks, tally
from orderlake.llm.documents import select_ids_and_texts
from orderlake.llm.words import Words, mix64, window_fingerprints, window_starts

PARITY_WORDS = 4

_SETS_SCHEMA = """doc_id long, text_hash long, size long, digest binary, shared array<long>, commonness double,
    parity array<long>"""


def _distinct_shingles(
    texts: ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct shingle fingerprints per text, with offsets. Pad short, non-blank texts to one shingle."""
    words = Words(texts, lower_case=True)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.fingerprints()
    starts, offsets = window_starts(offsets, shingle_words)
    shingles = window_fingerprints(padded, shingle_words)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return shingles[first_indices], np.searchsorted(first_indices, offsets)


def _summarize_sets(
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold_percent: int,
) -> dict:
    sizes = np.diff(offsets)
    is_candidate = (sizes > 0) & (
        100 * row_sums(frequencies > 1, offsets) >= threshold_percent * sizes
    )
    shared_indices = np.flatnonzero((frequencies > 1) & np.repeat(is_candidate, sizes))
    shared = shingles[shared_indices]
    shared_offsets = np.searchsorted(shared_indices, offsets)
    row_indices = offsets_to_row_indices(shared_offsets)
    sorted_by_frequency = shared[np.lexsort((frequencies[shared_indices], row_indices))]
    digests = np.stack(
        [
            row_sums(values, offsets, np.uint64)
            for values in (shingles, mix64(shingles))
        ],
        axis=1,
    )
    num_bits = 64 * PARITY_WORDS
    parity_bits = (
        np.bincount(
            row_indices * num_bits + (shared % np.uint64(num_bits)).view(np.int64),
            minlength=len(sizes) * num_bits,
        )
        % 2
    )
    row_offsets = np.arange(len(sizes) + 1)
    return {
        "size": sizes,
        "digest": pc.if_else(
            is_candidate, pack_ragged(digests.ravel(), 2 * row_offsets), None
        ),
        "shared": pa.ListArray.from_arrays(
            shared_offsets, sorted_by_frequency.view(np.int64)
        ),
        "commonness": (row_sums(frequencies, offsets) + digests[:, 0] / 2.0**64)
        / np.maximum(sizes, 1),
        "parity": pa.ListArray.from_arrays(
            PARITY_WORDS * row_offsets, np.packbits(parity_bits).view(np.int64)
        ),
    }


def shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Return one row per document with its `doc_id`, `text_hash` and shingle set `size`. Join candidates also have:

    - `digest`: a 128-bit hash that is equal for identical sets; null for non-candidates
    - `shared`: the shingles that may occur in other documents, in a global order of ascending document frequency
    - `commonness`: the mean document frequency of the shingles, with a pseudo-random tie-breaker
    - `parity`: one bit per hash bucket, set if `shared` has an odd number of shingles in that bucket
    """
    blocks = DocumentBlocks(
        select_ids_and_texts(docs).withColumn("text_hash", xxhash64("text")),
        block_bytes,
    )
    # An overestimated frequency only retains an extra shingle or changes its sort position, so results are unaffected.
    counter = blocks.census(coarse=True, ceiling=2**32 - 1)

    def count_shingles(block_id: int, rows: pa.Table) -> pa.Table:
        return counter.ballots(
            block_id, _distinct_shingles(rows["text"], shingle_words)[0]
        )

    def summarize_block(_: int, rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = _distinct_shingles(rows["text"], shingle_words)
        summary = _summarize_sets(
            shingles,
            offsets,
            counter.totals(global_counts, shingles),
            threshold_percent,
        )
        return pa.table(
            {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], **summary}
        )

    return blocks.apply_with(
        tally(counter, blocks.apply(count_shingles, PARTIAL_COUNTS_SCHEMA), at_least=2),
        summarize_block,
        _SETS_SCHEMA,
    )
