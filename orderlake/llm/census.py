"""Count fingerprints across a corpus and look up the global counts for each document.

One row per word or window would make the shuffle many times larger than the text. Instead, documents are
hash-partitioned into blocks of bounded size. Each block pre-aggregates its fingerprints and sends packed partial
counts to buckets, each of which owns a fingerprint range. A bucket sums its partial counts and returns the totals to
each block. This limits skew: however frequent a fingerprint is, its bucket receives it at most once per block.

With very many buckets, each block would send only a tiny payload to each. In that case it sends to far fewer
intermediate aggregators (relays). A relay sums a fingerprint range over many blocks, forwards the partial counts as
a block would, and routes the totals back.

All passes in a plan reuse the same shuffle of the texts, and lost tasks are simply recomputed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from orderlake.llm.arrays import (
    SLICE_BYTES,
    look_up,
    pack_ragged,
    tune_allocator,
    row_sums,
    run_length_offsets,
    sum_by_key,
    unpack_ragged,
)
from orderlake.llm.documents import group_round_robin
from orderlake.operators.frames import explode_range

PARTIAL_COUNTS_SCHEMA = "bucket int, block int, keys binary, counts binary"
_NO_COUNT_LIMIT = np.iinfo(np.int64).max
# With up to 2 ** _DIRECT_BITS buckets, blocks send their counts directly, without relays.
_DIRECT_BITS = 13
# Estimated per-row overhead in bytes, excluding the text.
_ROW_BYTES = 32


@dataclass(frozen=True)
class FingerprintCounter:
    """Counts fingerprints in `2 ** bucket_bits` buckets, with each relay serving `2 ** relay_bits` of them.

    In `coarse` mode, only the 32 bits after each fingerprint's bucket prefix are sent. This halves the shuffle size,
    but collisions inflate about one count in several thousand. They never cause an undercount. Counts are capped at
    `ceiling`.
    """

    bucket_bits: int
    coarse: bool = False
    ceiling: int = _NO_COUNT_LIMIT
    relay_bits: int = 0

    def _types(self) -> tuple[type, type]:
        return np.uint32 if self.coarse else np.uint64, np.min_scalar_type(
            self.ceiling
        ).type

    def _key_bits(self) -> int:
        return 32 if self.coarse else 64 - self.bucket_bits

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> np.uint64(64 - self.bucket_bits - self._key_bits())

    def _table(
        self, buckets, blocks, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        key_type, count_type = self._types()
        return pa.table(
            {
                "bucket": np.asarray(buckets, np.int32),
                "block": np.asarray(blocks, np.int32),
                "keys": pack_ragged(keys.astype(key_type), offsets),
                "counts": pack_ragged(
                    np.minimum(counts, self.ceiling).astype(count_type), offsets
                ),
            }
        )

    def read(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a table of partial or global counts into keys, counts and row offsets."""
        key_type, count_type = self._types()
        keys, offsets = unpack_ragged(table["keys"], key_type)
        return (
            keys,
            unpack_ragged(table["counts"], count_type)[0].astype(np.int64),
            offsets,
        )

    def ballots(
        self, block: int, fingerprints: np.ndarray, weights: np.ndarray | None = None
    ) -> pa.Table:
        """Aggregate a block's fingerprints into partial counts, with one row per bucket or relay."""
        keys, counts = sum_by_key(self._keys(fingerprints), weights)
        buckets = keys >> np.uint64(self._key_bits() + self.relay_bits)
        offsets = run_length_offsets(buckets)
        return self._table(
            buckets[offsets[:-1]],
            np.full(len(offsets) - 1, block),
            keys,
            counts,
            offsets,
        )

    def own_totals(self, partial_counts: pa.Table) -> np.ndarray:
        """Return each key's total across `partial_counts`, aligned with the unpacked keys."""
        keys, counts, _ = self.read(partial_counts)
        order = np.argsort(keys)
        run_offsets = run_length_offsets(keys[order])
        totals = np.empty_like(counts)
        totals[order] = np.repeat(
            row_sums(counts[order], run_offsets), np.diff(run_offsets)
        )
        return totals

    def answers(
        self, partial_counts: pa.Table, totals: np.ndarray, at_least: int
    ) -> pa.Table:
        """Replace each block's partial counts with `totals`, dropping keys whose total is below `at_least`."""
        keys, offsets = unpack_ragged(partial_counts["keys"], self._types()[0])
        frequent_idx = np.flatnonzero(totals >= at_least)
        offsets = np.searchsorted(frequent_idx, offsets)
        table = self._table(
            partial_counts["bucket"],
            partial_counts["block"],
            keys[frequent_idx],
            totals[frequent_idx],
            offsets,
        )
        return table.filter(np.diff(offsets) > 0)

    def totals(self, global_counts: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each fingerprint in the `global_counts` returned to a block, defaulting to 0."""
        keys, counts, offsets = self.read(global_counts)
        if self.coarse:
            keys = keys | np.repeat(
                global_counts["bucket"].to_numpy().astype(np.uint64) << np.uint64(32),
                np.diff(offsets),
            )
        return look_up(self._keys(fingerprints), keys, counts, missing=0)


def _group_by_bucket(
    counter: FingerprintCounter, partial_counts: DataFrame
) -> tuple[GroupedData, GroupedData | None]:
    """Return the partial counts grouped by bucket and by relay. The latter is None if relays are not used."""
    if not counter.relay_bits:
        return group_round_robin(partial_counts, "bucket", 2**counter.bucket_bits), None

    def aggregate_relay(relay_key: tuple, relay_counts: pa.Table) -> pa.Table:
        return replace(counter, relay_bits=0).ballots(
            relay_key[0].as_py(), *counter.read(relay_counts)[:2]
        )

    relay_id = (
        col("bucket") * 2**counter.relay_bits + col("block") % 2**counter.relay_bits
    )
    relays = group_round_robin(
        partial_counts.withColumn("relay", relay_id), "relay", 2**counter.bucket_bits
    )
    return (
        group_round_robin(
            relays.applyInArrow(aggregate_relay, PARTIAL_COUNTS_SCHEMA),
            "bucket",
            2**counter.bucket_bits,
        ),
        relays,
    )


def tally(
    counter: FingerprintCounter, partial_counts: DataFrame, at_least: int
) -> DataFrame:
    """Return the global counts of each block's fingerprints, omitting counts below `at_least`."""

    def compute_bucket_totals(bucket_counts: pa.Table) -> pa.Table:
        return counter.answers(
            bucket_counts, counter.own_totals(bucket_counts), at_least
        )

    def route_totals_to_blocks(
        relay_counts: pa.Table, relay_totals: pa.Table
    ) -> pa.Table:
        return counter.answers(
            relay_counts,
            counter.totals(relay_totals, counter.read(relay_counts)[0]),
            at_least,
        )

    buckets, relays = _group_by_bucket(counter, partial_counts)
    global_counts = buckets.applyInArrow(compute_bucket_totals, PARTIAL_COUNTS_SCHEMA)
    if relays is None:
        return global_counts
    return relays.cogroup(
        group_round_robin(global_counts, "block", 2**counter.bucket_bits)
    ).applyInArrow(route_totals_to_blocks, PARTIAL_COUNTS_SCHEMA)


def merge_partial_counts(
    counter: FingerprintCounter, partial_counts: DataFrame
) -> DataFrame:
    """Return one row per `fingerprint` with its total `count`. The counter must not be in coarse mode."""

    def sum_counts(bucket_counts: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(*counter.read(bucket_counts)[:2])
        return pa.table({"fingerprint": keys.view(np.int64), "count": counts})

    return _group_by_bucket(counter, partial_counts)[0].applyInArrow(
        sum_counts, "fingerprint long, count long"
    )


class DocumentBlocks:
    """Documents hash-partitioned by `doc_id` and `text` into blocks of about `block_bytes` of text.

    If duplicate rows could overflow a block, they are counted first and the hash is salted with each copy's index.
    """

    def __init__(self, texts: DataFrame, block_bytes: int = SLICE_BYTES):
        size_counts = texts.groupBy(
            "doc_id", octet_length("text").alias("bytes")
        ).count()
        total_bytes, max_duplicate_bytes = size_counts.selectExpr(
            "sum(bytes * count)", f"max((bytes + {_ROW_BYTES}) * (count - 1))"
        ).first()
        self.count = max(1, math.ceil((total_bytes or 0) / block_bytes))
        row_hash = xxhash64("doc_id", "text")
        if (max_duplicate_bytes or 0) > block_bytes:
            distinct = texts.groupBy(*texts.columns).agg(count("*").alias("copies"))
            texts = explode_range(distinct, col("copies"), "copy")
            row_hash = xxhash64(row_hash, "copy")
        with_block = texts.withColumn(
            "block", pmod(row_hash, lit(self.count)).cast("int")
        ).drop("copies", "copy")
        self._groups = group_round_robin(with_block, "block", self.count)

    def census(
        self, coarse: bool = False, ceiling: int = _NO_COUNT_LIMIT
    ) -> FingerprintCounter:
        """Create a counter with about one bucket per block. `coarse` is ignored if relays are needed."""
        bits = max(1, self.count.bit_length() - 1)
        return (
            FingerprintCounter(bits, coarse, ceiling)
            if bits <= _DIRECT_BITS
            else FingerprintCounter(bits, False, ceiling, bits // 2)
        )

    def apply(
        self, function: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call `function` with each block's ID and rows."""

        def process_block(key: tuple, rows: pa.Table) -> pa.Table:
            tune_allocator()
            return function(key[0].as_py(), rows)

        return self._groups.applyInArrow(process_block, schema)

    def apply_with(
        self,
        global_counts: DataFrame,
        function: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `function` with each block's ID, its rows and the matching rows of `global_counts`."""

        def process_block(
            key: tuple, rows: pa.Table, block_totals: pa.Table
        ) -> pa.Table:
            tune_allocator()
            return function(key[0].as_py(), rows, block_totals)

        return self._groups.cogroup(
            group_round_robin(global_counts, "block", self.count)
        ).applyInArrow(process_block, schema)
