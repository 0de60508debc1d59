"""Align the tokens of two tokenizers over a corpus for cross-tokenizer distillation.

The corpus is deduplicated by full text, so each distinct text is tokenized and aligned once and its links are weighted
by its frequency. Aligned texts are stored in blocks. Each block lists its distinct ID pairs, so even the most frequent
pair produces only one row per block. Corpus-wide pair counts are then joined back to the blocks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    struct,
    unhex,
)

from orderlake.llm.arrays import (
    SLICE_BYTES,
    to_ragged_bytes,
    lengths_to_offsets,
    row_sums,
    slice_task_batches,
)
from orderlake.llm.documents import select_ids_and_texts
from orderlake.llm.parcels import opened, serialize_table
from orderlake.llm.token_bytes import ByteTokenizer, load_tokenizer
from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage

_BLOCK_SCHEMA = "texts binary, links binary, pairs array<long>, counts array<long>"
_METRICS_SCHEMA = """digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups_sha256 string"""
_A_ENDS, _B_ENDS = 1, 2


@dataclass(frozen=True)
class AlignedTexts:
    """Flattened tokens for a batch of texts. Offsets delimit the groups in `a_ids` and `b_ids`, and each text's groups.

    `links` packs the A ID into the high 32 bits and the B ID into the low 32 bits. `link_offsets` delimits its groups.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    links: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    link_offsets: np.ndarray
    group_offsets: np.ndarray

    def per_text(self, offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets[self.group_offsets]).astype(np.int64)


class Aligner:
    """Aligns the output of tokenizers A and B for batches of texts."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self._a, self._b = a, b
        self._ids = max(len(a.spellings), len(b.spellings))
        self._written_ids = pa.array(
            [f"{token_id}{sep}" for sep in ",|;" for token_id in range(self._ids)]
        )

    def align(self, texts: pa.Array) -> AlignedTexts:
        prefixed = pc.binary_join_element_wise("", texts, " ")
        (a_ids, a_bounds, a_exact), (b_ids, b_bounds, b_exact) = self._a.encode(
            prefixed
        ), self._b.encode(prefixed)
        has_tokens = a_exact & b_exact & (pc.binary_length(texts).to_numpy() > 0)
        a_ids = a_ids[np.repeat(has_tokens, np.diff(a_bounds))]
        b_ids = b_ids[np.repeat(has_tokens, np.diff(b_bounds))]
        a_ends = self._a.ends(a_ids)
        byte_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        byte_flags[a_ends] = _A_ENDS
        byte_flags[self._b.ends(b_ids)] += _B_ENDS
        # Between consecutive token boundaries, exactly one A token overlaps exactly one B token.
        end_flags = byte_flags[np.flatnonzero(byte_flags > 0)]
        a_indices = lengths_to_offsets(end_flags != _B_ENDS)
        b_indices = lengths_to_offsets(end_flags != _A_ENDS)
        links = a_ids[a_indices[:-1]].astype(np.int64) << 32 | b_ids[b_indices[:-1]]
        link_offsets = np.append(0, np.flatnonzero(end_flags == _A_ENDS + _B_ENDS) + 1)
        a_offsets = a_indices[link_offsets]
        b_offsets = b_indices[link_offsets]
        group_offsets = np.searchsorted(
            a_offsets, lengths_to_offsets(np.diff(a_bounds) * has_tokens)
        )
        return AlignedTexts(
            a_ids, b_ids, links, a_offsets, b_offsets, link_offsets, group_offsets
        )

    def written_groups(self, aligned: AlignedTexts) -> list[memoryview]:
        """Serialize each text's groups in the form `a1,a2|b1;a3|b2,b3`."""
        a_sizes = np.diff(aligned.a_offsets)
        b_sizes = np.diff(aligned.b_offsets)
        offsets = aligned.a_offsets + aligned.b_offsets
        codes = np.empty(offsets[-1], np.uint32)
        codes[
            np.arange(len(aligned.a_ids)) + np.repeat(aligned.b_offsets[:-1], a_sizes)
        ] = aligned.a_ids
        codes[
            np.arange(len(aligned.b_ids)) + np.repeat(aligned.a_offsets[1:], b_sizes)
        ] = aligned.b_ids
        codes[offsets[:-1] + a_sizes - 1] += self._ids
        codes[offsets[1:] - 1] += 2 * self._ids
        data, starts = to_ragged_bytes(self._written_ids.take(codes))
        return [
            data.data[start:end][:-1]
            for start, end in pairwise(starts[offsets[aligned.group_offsets]].tolist())
        ]


@dataclass(frozen=True)
class Alignment:
    """Result of `align_tokenizers`: per-document metrics (`documents`) and token ID pair counts (`pairs`)."""

    documents: DataFrame
    pairs: DataFrame


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _align_batch(
    aligner: Aligner, batch: pa.RecordBatch, with_groups: bool
) -> pa.RecordBatch:
    aligned = aligner.align(batch["text"])
    groups = aligner.written_groups(aligned)
    n_links = aligned.per_text(aligned.link_offsets)
    metrics = {
        "digest": batch["digest"],
        "n_a": aligned.per_text(aligned.a_offsets),
        "n_b": aligned.per_text(aligned.b_offsets),
        "n_groups": np.diff(aligned.group_offsets),
        "n_links": n_links,
        "groups_sha256": [
            hashlib.sha256(serialized).hexdigest() if serialized else ""
            for serialized in groups
        ],
    }
    if with_groups:
        metrics["groups"] = [str(serialized, "ascii") for serialized in groups]
    links = pc.dictionary_encode(pa.array(aligned.links))
    counts = np.bincount(
        links.indices.to_numpy(),
        np.repeat(batch["copies"].to_numpy().astype(np.float64), n_links),
    )
    return pa.record_batch(
        {
            "texts": [serialize_table(pa.table(metrics))],
            "links": [serialize_table(pa.table({"place": links.indices}))],
            "pairs": pa.ListArray.from_arrays([0, len(counts)], links.dictionary),
            "counts": pa.ListArray.from_arrays(
                [0, len(counts)], counts.astype(np.int64)
            ),
        }
    )


def _aligned_blocks(
    distinct_texts: DataFrame, paths: list[str], with_groups: bool, block_bytes: int
) -> DataFrame:
    broadcast = distinct_texts.sparkSession.sparkContext.broadcast(
        {"files": [Path(p).read_bytes() for p in paths]}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_task_batches(batches, "text", block_bytes):
            # Store the aligner on the worker's copy of the broadcast so encoder word caches persist across tasks.
            if "aligner" not in broadcast.value:
                broadcast.value["aligner"] = Aligner(
                    *map(load_tokenizer, broadcast.value["files"])
                )
            yield _align_batch(broadcast.value["aligner"], batch, with_groups)

    return stage(
        distinct_texts.mapInArrow(align_partition, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized_metrics, links, totals in zip(
            batch["texts"], batch["links"], batch["totals"]
        ):
            metrics = opened(serialized_metrics)
            pair_indices = opened(links)["place"].to_numpy()
            offsets = lengths_to_offsets(metrics["n_links"].to_numpy())
            order = np.argsort(totals.values.field("place").to_numpy())
            for name, field in (("n_best", "is_best"), ("count_sum", "count")):
                pair_values = totals.values.field(field).to_numpy(zero_copy_only=False)[
                    order
                ]
                sums = pa.array(row_sums(pair_values[pair_indices], offsets))
                metrics = metrics.add_column(
                    metrics.column_names.index("groups_sha256"), name, sums
                )
            yield from metrics.to_batches()


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    with_groups: bool = False,
    block_bytes: int = SLICE_BYTES // 2,
) -> Alignment:
    """Align two tokenizers (byte-level `.json` files or SentencePiece models) on each text, prefixed with a space.

    A link is an A token and a B token whose byte ranges overlap. Token boundaries shared by both tokenizers split a
    text into groups. `pairs` contains each linked `a_id` and `b_id`, its corpus-wide link `count`, and `is_best`,
    which marks the highest count for that B ID, including ties. `documents` has one row per input row: `doc_id`,
    token counts `n_a` and `n_b`, `n_groups`, `n_links`, `n_best` (links that belong to best pairs), `count_sum` (pair
    counts summed over its links) and `groups_sha256`, the digest of the groups serialized as `a1,a2|b1;a3|b2,b3`.
    Set `with_groups` to also return that string as `groups`.

    Texts that are null, empty, or do not round-trip exactly through both tokenizers get zero counts and an empty
    digest. Special tokens are treated as plain text, and texts are never truncated. Duplicate rows are each counted
    and returned. Document IDs are passed through, including nulls, and other columns are ignored. An empty corpus
    returns no rows.
    """
    texts = select_ids_and_texts(docs)
    distinct_texts = (
        texts.groupBy("text").agg(count("*").alias("copies")).select("*", _digest())
    )
    blocks = _aligned_blocks(distinct_texts, [a_file, b_file], with_groups, block_bytes)

    partial_counts = blocks.select(inline(arrays_zip("pairs", "counts"))).toDF(
        "pair", "count"
    )
    pair_counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    id_cols = {"a_id": shiftright("pair", 32), "b_id": col("pair") % 2**32}
    # Each window partition has at most one row per A token ID.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pairs = stage(pair_counts.withColumns(id_cols).withColumn("is_best", is_best))

    block_pairs = blocks.select("block", posexplode("pairs").alias("place", "pair"))
    with_counts = skew_join(
        block_pairs, pairs.select("pair", "count", "is_best"), "pair", "inner"
    )
    totals = with_counts.groupBy("block").agg(
        collect_list(struct("place", "count", "is_best")).alias("totals")
    )
    blocks_with_totals = blocks.select("block", "texts", "links").join(
        totals, "block", "left"
    )
    metrics = blocks_with_totals.withColumn(
        "totals", coalesce("totals", array())
    ).mapInArrow(
        _compute_metrics, _METRICS_SCHEMA + (", groups string" if with_groups else "")
    )
    documents = skew_join(
        stage(texts.select("doc_id", _digest())), stage(metrics), "digest", "inner"
    )
    return Alignment(
        documents.drop("digest"), pairs.select("a_id", "b_id", "count", "is_best")
    )
