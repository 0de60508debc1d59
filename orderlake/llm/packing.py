"""Packing documents into training sequences by power-of-two decomposition.

Each document is split into maximum-length chunks, plus one chunk per set bit of the remaining length. Each chunk is a
separate sequence, and sequences of equal length form a bucket from which batches are sampled. As a result, no sequence
spans two documents or needs padding. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, shiftleft
from pyspark.sql.types import StructType

from orderlake.llm.arrays import lengths_to_offsets, pack_ragged, slice_task_batches
from orderlake.llm.documents import text_or_empty
from orderlake.llm.encoding import Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, bucket int, ids binary"
)
_BUCKET_SHIFT = 58


def decompose(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and bucket (log2 of its length), longest first within each document."""
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    flat_indices = np.repeat(np.arange(counts.size), counts.ravel())
    return flat_indices // len(buckets), buckets[flat_indices % len(buckets)]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 1024,
    end_id: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into sequences whose lengths are powers of two.

    Returns one row per sequence: `doc_id`, its `start` offset within the document's `doc_tokens` tokens, its `length`,
    its `bucket`, the token `ids` as little-endian uint32 values, and a `sequence_id`. The `sequence_id` is unique and
    sorts by bucket, but depends on the input partitioning. No shuffle is performed.

    A null or empty text produces only `end_id`, and texts are never truncated. Duplicate rows are each packed, as
    required for mixes that repeat documents. An empty corpus returns no rows. Document ids, including nulls, and the
    `carry` columns are passed through; other columns are ignored. `tokenizer_file` is read on the driver and broadcast
    to the executors.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_task_batches(batches, "text"):
            # Store the encoder in the worker's copy of the broadcast value so its word cache is reused across tasks.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = Encoder(
                    tokenizer_bc.value["definition"]
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            doc_indices, buckets = decompose(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(1 << buckets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": 1 << buckets,
                    "doc_tokens": doc_tokens[doc_indices],
                    "bucket": buckets.astype(np.int32),
                    "ids": pack_ragged(
                        np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                        chunk_offsets,
                    ),
                    **{name: batch[name].take(doc_indices) for name in carry},
                }
            )

    sequence_id = (
        shiftleft(col("bucket").cast("long"), _BUCKET_SHIFT)
        + monotonically_increasing_id()
    )
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *carry
    )
    schema = StructType(
        [*StructType.fromDDL(_PIECES_SCHEMA), *(texts.schema[name] for name in carry)]
    )
    return texts.mapInArrow(pack_batches, schema).withColumn("sequence_id", sequence_id)


def bucket_sizes(sequences: DataFrame) -> DataFrame:
    """Count the sequences and tokens in each bucket, for planning a sequence-length curriculum."""
    return sequences.groupBy("bucket", "length").agg(
        count("*").alias("sequences"), F.sum("length").alias("tokens")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by bucket, so any rows from one file can be stacked into a batch."""
    sequences.write.partitionBy("bucket").parquet(path, compression="zstd")
