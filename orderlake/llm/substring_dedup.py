"""Substring deduplication: find and remove repeated passages by doubling the window length at each level.

A window can only repeat if both of its halves do, so only the shortest windows are counted exhaustively. Repeated
windows are paired into candidates of twice the length and counted again, until no candidates remain or the target
length is reached. Longer duplicates need no extra level because they consist of repeated windows.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.arrays import SLICE_BYTES, row_sums
from orderlake.llm.census import (
    PARTIAL_COUNTS_SCHEMA,
    DocumentBlocks,
    FingerprintCounter,
    tally,
)
from orderlake.llm.documents import select_ids_and_texts
from orderlake.llm.words import (
    Words,
    window_coverage_mask,
    window_fingerprints,
    window_starts,
)

_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    removed_spans array<struct<start: long, length: long>>"""


def _level_lengths(window: int, min_length: int) -> list[int]:
    """Return each level's window length: twice the previous one, or one less if the halves overlap (9, 18, 35)."""
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= min_length:
        lengths.insert(0, half)
    return lengths


def _make_first_level_fn(
    length: int, counter: FingerprintCounter
) -> Callable[[int, pa.Table], pa.Table]:
    def count_windows(block_id: int, rows: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        starts, _ = window_starts(words.offsets, length)
        return counter.ballots(
            block_id, window_fingerprints(words.fingerprints(), length)[starts]
        )

    return count_windows


def _make_next_level_fn(
    half: int,
    prev_counter: FingerprintCounter,
    length: int,
    counter: FingerprintCounter,
) -> Callable[..., pa.Table]:
    def count_candidates(
        block_id: int, rows: pa.Table, prev_counts: pa.Table
    ) -> pa.Table:
        # Skip the text of blocks that had no repeated windows at the previous level.
        words = Words(rows["text"] if len(prev_counts) else rows["text"][:0])
        fingerprints = words.fingerprints()
        is_repeated = (
            prev_counter.totals(prev_counts, window_fingerprints(fingerprints, half))
            > 1
        )
        starts, _ = window_starts(words.offsets, length)
        candidates = starts[is_repeated[starts] & is_repeated[starts + length - half]]
        return counter.ballots(
            block_id, window_fingerprints(fingerprints, length)[candidates]
        )

    return count_candidates


def _removed_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the contiguous spans of removed words in each text."""
    is_boundary = np.diff(is_removed, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_span_start = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_span_start]
    lengths = np.diff(boundaries)[is_span_start]
    span_offsets = np.searchsorted(starts, offsets)
    rel_starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    return pa.ListArray.from_arrays(
        span_offsets,
        pa.StructArray.from_arrays([rel_starts, lengths], ["start", "length"]),
    )


def _make_removal_fn(
    length: int, counter: FingerprintCounter
) -> Callable[..., pa.Table]:
    def remove_repeats(_: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        starts, _ = window_starts(words.offsets, length)
        is_repeated = (
            counter.totals(
                counts, window_fingerprints(words.fingerprints(), length)[starts]
            )
            > 1
        )
        is_removed = window_coverage_mask(
            starts[is_repeated], length, len(words.starts)
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": row_sums(is_removed, words.offsets),
                "text": words.joined(~is_removed),
                "removed_spans": _removed_spans(is_removed, words.offsets),
            }
        )

    return remove_repeats


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    shortest_level: int = 8,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those within a single
    document. Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined by
    spaces) and `removed_spans` (measured in words).

    Null or empty texts have no words, and texts shorter than the window keep all their words. Duplicate rows count
    as separate occurrences. IDs are passed through, including nulls, and other columns are ignored. Windows are
    compared by 64-bit fingerprint. Texts are never truncated, and an empty corpus returns no rows. `shortest_level`
    and `block_bytes` only affect performance.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(select_ids_and_texts(docs), block_bytes)
    # Coarse counts are safe before the last level: overcounting only delays pruning a false positive.
    lengths = _level_lengths(window, shortest_level)
    levels = [
        (length, blocks.census(coarse=length < window, ceiling=2)) for length in lengths
    ]
    repeats = tally(
        levels[0][1],
        blocks.apply(_make_first_level_fn(*levels[0]), PARTIAL_COUNTS_SCHEMA),
        at_least=2,
    )
    for (half, prev_counter), (length, counter) in pairwise(levels):
        partial_counts = blocks.apply_with(
            repeats,
            _make_next_level_fn(half, prev_counter, length, counter),
            PARTIAL_COUNTS_SCHEMA,
        )
        repeats = tally(counter, partial_counts, at_least=2)
    return blocks.apply_with(repeats, _make_removal_fn(*levels[-1]), _RESULT_SCHEMA)
