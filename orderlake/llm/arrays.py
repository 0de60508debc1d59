"""Utilities for ragged NumPy arrays, including Arrow conversions that avoid a Python object per value.

A ragged array is a flat array of values together with `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import os
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task converts to arrays at a time. Working memory is roughly 20 times this size.
SLICE_BYTES = 4 * 1024 * 1024

# Set this environment variable to 0 on the executors, via `spark.executorEnv`, to disable allocator tuning.
ALLOCATOR_VARIABLE = "ORDERLAKE_TUNE_ALLOCATOR"
# glibc mallopt parameter IDs for M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, mapped to their values in bytes.
_ALLOCATOR_OPTIONS = {-1: 128 * 1024 * 1024, -3: 32 * 1024 * 1024}

ArrowColumn = pa.Array | pa.ChunkedArray


def _load_glibc() -> ctypes.CDLL | None:
    libc = (
        ctypes.CDLL(None)
        if sys.platform == "linux" and os.environ.get(ALLOCATOR_VARIABLE) != "0"
        else None
    )
    return libc if hasattr(libc, "malloc_trim") else None


def tune_allocator() -> None:
    """Configure the worker to retain freed memory for reuse, in a heap shared by NumPy and Arrow.

    By default, freed memory is returned to the OS immediately, and the resulting page faults can cost more than the
    computation. Spark reuses workers, so later UDFs in the application inherit these settings. Use
    `ALLOCATOR_VARIABLE` to opt out.
    """
    if libc := _load_glibc():
        pa.set_memory_pool(pa.system_memory_pool())
        for option, value in _ALLOCATOR_OPTIONS.items():
            libc.mallopt(option, value)


@contextmanager
def working_memory() -> Iterator[None]:
    """Release freed memory to the OS when the block completes, to reduce the footprint of idle workers."""
    yield
    if libc := _load_glibc():
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_length_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's total weight, or its count if `weights` is None."""
    if weights is None:
        sorted_keys = np.sort(keys)
        run_offsets = run_length_offsets(sorted_keys)
        return sorted_keys[run_offsets[:-1]], np.diff(run_offsets)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    run_offsets = run_length_offsets(sorted_keys)
    return sorted_keys[run_offsets[:-1]], row_sums(weights[order], run_offsets)


def look_up(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: int
) -> np.ndarray:
    """Return the value for each query key, or `missing` if it is not in `keys`."""
    indices = pc.index_in(pa.array(query_keys), pa.array(keys)).fill_null(len(keys))
    return np.append(values, values.dtype.type(missing))[indices.to_numpy()]


def to_ragged_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged byte array. Nulls become empty rows."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    array = array.fill_null(b"") if array.null_count else array
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into a binary value, which Spark transfers much faster than a numeric array."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_ragged(column: ArrowColumn, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `pack_ragged` into its values and offsets."""
    data, offsets = to_ragged_bytes(column)
    return (
        np.require(data.view(dtype), requirements=["ALIGNED"]),
        offsets // np.dtype(dtype).itemsize,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice holds about `target_bytes` of `column`."""
    tune_allocator()
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_length_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def slice_task_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply `slice_batches` to a task's entire input, then release the worker's freed memory."""
    with working_memory():
        yield from slice_batches(batches, column, target_bytes)
