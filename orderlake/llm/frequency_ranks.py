"""Exact corpus-wide frequency ranking of keys, with the ranks routed back to the blocks that contain them.

The set of frequent keys grows with the corpus, so it is never broadcast. Each block hash-partitions its counts and
sends them as serialized payloads to the nodes that own the keys, and the ranks return along the same route. If the
node count exceeds the maximum fan-out, routing takes several hops with partial aggregation at each. This bounds how
many times a node receives any key, even the hottest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from orderlake.llm.arrays import ArrowColumn, tune_allocator, run_length_offsets
from orderlake.llm.documents import group_round_robin
from orderlake.llm.parcels import deserialize_tables, opened, serialize_table
from orderlake.operators.ordered import with_global_row_number
from orderlake.sources.scratch import stage

_ENTRIES_PER_NODE = 2**20
# Maximum number of payloads per count table, and the serialization overhead of one payload measured in entries.
_MOST_PARCELS = 512
_ENTRIES_PER_PAYLOAD = 16

_ROUTED_PAYLOAD_SCHEMA = "node long, parcel binary"


@dataclass(frozen=True)
class KeyKind:
    """A key type: `hashes` computes its 64-bit partitioning hashes, and `add_up` sums `count` by `key`.

    If `is_long` is set, keys are not sent back. Each id returns with a `slot` instead: the key's row index in the
    sender's count table.
    """

    sql_type: str
    hashes: Callable[[ArrowColumn], np.ndarray]
    add_up: Callable[[pa.Table], pa.Table]
    is_long: bool = False


@dataclass(frozen=True)
class Ranking:
    """Result of `rank_by_frequency`.

    `frequent` has the columns `key`, `count` and `id`. `by_block` holds each block's serialized mappings from `key` or
    `slot` to `id`.
    """

    frequent: DataFrame
    by_block: DataFrame


def _serialize_by_node(table: pa.Table, node_ids: np.ndarray) -> dict[str, pa.Array]:
    order = np.argsort(node_ids, kind="stable")
    table, offsets = table.take(order), run_length_offsets(node_ids[order])
    payloads = [
        serialize_table(table[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return {
        "node": pa.array(node_ids[order[offsets[:-1]]], pa.int64()),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _with_slots(tally: pa.Table) -> pa.Table:
    return tally.append_column("slot", pa.array(np.arange(len(tally), dtype=np.int32)))


def _partition_counts(count_tables: DataFrame, kind: KeyKind, span: int) -> DataFrame:
    """Hash-partition each count table across the aligned range of `span` nodes that contains its current node."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tune_allocator()
        for batch in batches:
            for sender, node, serialized in zip(
                batch["sender"], batch["node"].to_pylist(), batch["tally"]
            ):
                counts = (
                    _with_slots(opened(serialized))
                    if kind.is_long
                    else opened(serialized)
                )
                node_offsets = (kind.hashes(counts["key"]) % np.uint64(span)).astype(
                    np.int32
                )
                payloads = _serialize_by_node(counts, node - node % span + node_offsets)
                yield pa.record_batch(
                    {**payloads, "sender": pa.repeat(sender, len(payloads["node"]))}
                )

    return count_tables.mapInArrow(
        partition_batches, f"{_ROUTED_PAYLOAD_SCHEMA}, sender long"
    )


def _merge_counts(
    payloads: DataFrame, kind: KeyKind, num_nodes: int, min_count: int
) -> DataFrame:
    """Sum the counts on each node, drop keys below `min_count`, and stage the result.

    `tally` holds the merged counts, and `asked` records which senders requested each of its rows.
    """

    def merge_node_counts(received: pa.Table) -> pa.Table:
        partial_counts = list(map(opened, received["parcel"]))
        entries = pa.concat_tables(partial_counts).combine_chunks()
        totals = kind.add_up(entries)
        frequent = totals.filter(pc.greater_equal(totals["count"], min_count))
        senders = np.repeat(
            received["sender"].to_numpy(), list(map(len, partial_counts))
        )
        requests = pa.table(
            {
                "sender": senders,
                "place": pc.index_in(entries["key"], frequent["key"].combine_chunks()),
            }
        )
        if kind.is_long:
            requests = requests.append_column("slot", entries["slot"])
        return pa.table(
            {
                "node": received["node"][:1],
                "tally": [serialize_table(frequent)],
                "asked": [serialize_table(requests.drop_null())],
            }
        )

    groups = group_round_robin(
        payloads.withColumn("group", col("node").cast("int")), "group", num_nodes
    )
    return stage(
        groups.applyInArrow(merge_node_counts, "node long, tally binary, asked binary")
    )


def _deserialize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, counts in zip(batch["node"], map(opened, batch["tally"])):
            yield from counts.append_column(
                "node", pa.repeat(node, len(counts))
            ).to_batches()


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            _serialize_by_node(
                pa.table(batch).select(["key", "id"]), batch["node"].to_numpy()
            )
        )


def _route_ids_to_senders(gathered: pa.Table, known: pa.Table) -> pa.Table:
    """Route a node's resolved ids back to the senders of the corresponding keys."""
    if not known.num_rows:
        return known
    ids = deserialize_tables(known["parcel"])
    counts = opened(gathered["tally"][0])
    requests = opened(gathered["asked"][0])
    join_key = "slot" if "slot" in ids.column_names else "key"
    row_indices = pc.index_in(
        _with_slots(counts)[join_key], ids[join_key].combine_chunks()
    ).take(requests["place"])
    matched = requests.append_column("row", row_indices).drop_null()
    responses = ids.take(matched["row"])
    if "slot" in matched.column_names:
        responses = pa.table({"slot": matched["slot"], "id": responses["id"]})
    return pa.table(_serialize_by_node(responses, matched["sender"].to_numpy()))


def rank_by_frequency(blocks: DataFrame, kind: KeyKind, min_count: int) -> Ranking:
    """Assign 1-based ids to keys that occur at least `min_count` times, ordered by descending count and then by key.

    `blocks` must be materialized. Each `block` has a `tally`, a serialized table of distinct keys and their counts,
    and `entries`, the number of rows in that table.
    """
    load = (
        blocks.agg(
            F.sum(col("entries") + _MOST_PARCELS * _ENTRIES_PER_PAYLOAD)
        ).first()[0]
        or 1
    )
    min_nodes = math.ceil(load / _ENTRIES_PER_NODE)
    num_hops = max(1, math.ceil(math.log(min_nodes, _MOST_PARCELS)))
    fan_out = math.ceil(min_nodes ** (1 / num_hops))
    num_nodes = fan_out**num_hops

    count_tables = blocks.selectExpr(
        "block AS sender", f"pmod(xxhash64(block), {num_nodes}) AS node", "tally"
    )
    hop_results = []
    for hop in range(1, num_hops + 1):
        hop_results.append(
            _merge_counts(
                _partition_counts(count_tables, kind, fan_out**hop),
                kind,
                num_nodes,
                min_count if hop == num_hops else 1,
            )
        )
        count_tables = hop_results[-1].selectExpr("node AS sender", "node", "tally")
    key_counts = stage(
        count_tables.mapInArrow(
            _deserialize_counts, f"key {kind.sql_type}, count long, node long"
        )
    )
    ranked = with_global_row_number(key_counts, [desc("count"), "key"], "id")

    ids = ranked.select("node", "key", "id").mapInArrow(
        _serialize_ids, _ROUTED_PAYLOAD_SCHEMA
    )
    for merged in reversed(hop_results):
        ids = (
            merged.groupBy("node")
            .cogroup(ids.groupBy("node"))
            .applyInArrow(_route_ids_to_senders, _ROUTED_PAYLOAD_SCHEMA)
        )
    return Ranking(ranked.drop("node"), ids.toDF("block", "parcel"))
