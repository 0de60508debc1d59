"""Split batches of texts into words and compute 64-bit fingerprints of words and word n-grams.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import (
    ArrowColumn,
    to_ragged_bytes,
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Hashing makes many passes over its input, so process it in chunks that fit in the CPU cache.
_VALUES_IN_CACHE = 16_384
_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each ordered pair of values."""
    combined = np.empty(len(first), np.uint64)
    for start in range(0, len(first), _VALUES_IN_CACHE):
        chunk = slice(start, start + _VALUES_IN_CACHE)
        combined[chunk] = mix64(
            first[chunk].astype(np.uint64, copy=False) * GOLDEN_GAMMA + second[chunk]
        )
    return combined


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Fingerprint the full contents of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    sums = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    positions = np.repeat(starts[long_spans], n_tail_chunks) + 8 * chunk_indices
    tail = (
        uint64_view[positions]
        & _LOW_BYTES[
            np.minimum(np.repeat(ends[long_spans], n_tail_chunks) - positions, 8)
        ]
    )
    sums[long_spans] += row_sums(
        combine(chunk_indices, tail), lengths_to_offsets(n_tail_chunks), np.uint64
    )
    return combine(lengths, sums)


def window_fingerprints(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Return a fingerprint for every full sliding window of `length` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        fingerprints = combine(fingerprints[:-step], fingerprints[step:])
        covered += step
    return fingerprints


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all windows of `length` values that fit in one ragged array row, and per-row offsets."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of which of `size` positions are covered by a window. The window `starts` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class Words:
    """Word boundaries for a batch of texts. Null texts have no words.

    `data` holds the texts in UTF-8, each followed by a line feed, and `text_offsets` holds their start offsets. Word i
    is `data[starts[i]:ends[i]]`, and `offsets` groups the words by text.
    """

    def __init__(self, texts: ArrowColumn, lower_case: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.ascii_lower(texts) if lower_case else texts
        self.data, self.text_offsets = to_ragged_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def fingerprints(self) -> np.ndarray:
        return span_fingerprints(self.data, self.starts, self.ends)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by `keep_mask` with single spaces."""
        word_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(word_indices, self.offsets)
        starts = self.starts[word_indices]
        ends = self.ends[word_indices] + 1
        ends[offsets[offsets > 0] - 1] -= 1
        # Adjacent words separated by a single space are copied as one contiguous run.
        is_gap = np.append(starts, -1) != np.append(-1, ends)
        run_lengths = np.diff(
            np.stack([starts[is_gap[:-1]], ends[is_gap[1:]]], axis=1).ravel(), prepend=0
        )
        copy_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        data = np.maximum(self.data, ~self.in_word * np.uint8(0x20))[: len(copy_mask)][
            copy_mask
        ]
        return pack_ragged(data, lengths_to_offsets(ends - starts)[offsets]).cast(
            pa.string(), safe=False
        )
