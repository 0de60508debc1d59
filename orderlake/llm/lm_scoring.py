"""Document scoring by likelihood under a recurrent language model trained on the corpus itself.

The most frequent words have their own output vectors. Every other word is assigned to a class by its last two bytes,
which are a good indicator of its language and word type, and gets a share of the class probability proportional to its
smoothed count. The model is therefore a normalized distribution over a vocabulary of any size, and only the fixed-size
network is ever broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64

from orderlake.llm.arrays import (
    SLICE_BYTES,
    ArrowColumn,
    slice_batches,
    look_up,
    pack_ragged,
    row_sums,
    unpack_ragged,
)
from orderlake.llm.averaging import train_and_average
from orderlake.llm.census import (
    PARTIAL_COUNTS_SCHEMA,
    DocumentBlocks,
    FingerprintCounter,
    merge_partial_counts,
    tally,
)
from orderlake.llm.documents import text_or_empty
from orderlake.llm.gru import Architecture, Gru
from orderlake.llm.words import Words, combine
from orderlake.sources.scratch import stage

# Additive smoothing: the pseudocount added to every word, including unseen ones.
_SMOOTHING = 0.1
_END_FINGERPRINT = 0
_ENDING_BITS = 0xFF
_TOKENS_PER_SHARD = 2_000_000
_LEARNING_RATE = 0.02

_METRICS_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double"


def _tokens(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text into word fingerprints plus an end token, and return the tokens and row offsets.

    The low bits of a word's fingerprint depend only on its last two bytes.
    """
    words = Words(texts, lower_case=True)
    last_byte = words.data[words.ends - 1]
    penultimate_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    suffix_mask = np.uint64(_ENDING_BITS)
    fingerprints = (
        words.fingerprints() & ~suffix_mask
        | combine(penultimate_byte, last_byte) & suffix_mask
    )
    return np.insert(
        fingerprints, words.offsets[1:], _END_FINGERPRINT
    ), words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class _Vocabulary:
    """Fingerprints of the `frequent` words, with the end token first, and each symbol's smoothed count (`masses`)."""

    frequent: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int


def _build_vocabulary(
    train_docs: DataFrame, counter: FingerprintCounter, arch: Architecture
) -> _Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield from counter.ballots(
                TaskContext.get().partitionId(), _tokens(batch["text"])[0]
            ).to_batches()

    counts = stage(
        merge_partial_counts(
            counter,
            train_docs.select("text").mapInArrow(count_tokens, PARTIAL_COUNTS_SCHEMA),
        )
    )
    is_word = col("fingerprint") != _END_FINGERPRINT
    top_words = (
        counts.orderBy(is_word, desc("count"), "fingerprint")
        .limit(arch.words)
        .collect()
    )
    rare_class = col("fingerprint").bitwiseAND(_ENDING_BITS) % arch.rare_classes
    class_stats = counts.groupBy(rare_class).agg(F.sum("count"), F.count("*")).collect()

    # Each rare-word class has one extra member that represents unseen words with its suffix.
    token_counts, member_counts = np.zeros(
        (2, arch.words + arch.rare_classes), np.int64
    )
    member_counts[0], member_counts[arch.words :] = 1, 1
    for class_id, class_tokens, class_members in class_stats:
        token_counts[arch.words + class_id] += class_tokens
        member_counts[arch.words + class_id] += class_members
    for symbol, (fingerprint, count) in enumerate(top_words):
        class_symbol = arch.words + (fingerprint & _ENDING_BITS) % arch.rare_classes
        token_counts[symbol], member_counts[symbol] = count, 1
        token_counts[class_symbol] -= count
        member_counts[class_symbol] -= 1
    frequent = np.array(
        [row.fingerprint for row in top_words] or [_END_FINGERPRINT], np.int64
    ).view(np.uint64)
    return _Vocabulary(
        frequent,
        token_counts + _SMOOTHING * member_counts,
        int(token_counts.sum()),
        sum(row[2] for row in class_stats),
    )


def _encode(
    blocks: DocumentBlocks,
    counter: FingerprintCounter,
    vocabulary: _Vocabulary,
    arch: Architecture,
) -> DataFrame:
    """Encode each text as `symbols` and compute the count-based metrics.

    At this stage, `score` is only the log10 probability of the rare words within their classes.
    """

    def count_tokens(block_id: int, rows: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(rows["text"])
        return counter.ballots(
            block_id,
            tokens,
            weights=np.repeat(~rows["held_out"].to_numpy(), np.diff(offsets)),
        )

    def encode_block(_: int, rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(rows["text"])
        dict_encoded = pa.array(tokens).dictionary_encode()
        unique_tokens = dict_encoded.dictionary.to_numpy()
        indices = dict_encoded.indices.to_numpy()
        counts = counter.totals(global_counts, unique_tokens)
        symbols = look_up(
            unique_tokens,
            vocabulary.frequent,
            np.arange(len(vocabulary.frequent)),
            missing=arch.words,
        )
        is_rare = symbols == arch.words
        symbols += is_rare * (
            (unique_tokens.view(np.int64) & _ENDING_BITS) % arch.rare_classes
        )
        unigram_log_probs = np.log10(
            (counts + _SMOOTHING)
            / (vocabulary.tokens + _SMOOTHING * (vocabulary.distinct + 1))
        )
        within_class_log_probs = is_rare * np.log10(
            (counts + _SMOOTHING) / vocabulary.masses[symbols]
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums((counts > 0)[indices], offsets),
                "train_tokens": np.full(len(rows), vocabulary.tokens),
                "base_score": row_sums(unigram_log_probs[indices], offsets, np.float64),
                "score": row_sums(within_class_log_probs[indices], offsets, np.float64),
                "symbols": pack_ragged(
                    symbols.astype(arch.symbol_type)[indices], offsets
                ),
            }
        )

    global_counts = tally(
        counter, blocks.apply(count_tokens, PARTIAL_COUNTS_SCHEMA), at_least=1
    )
    return blocks.apply_with(
        global_counts, encode_block, f"{_METRICS_SCHEMA}, score double, symbols binary"
    )


def _train(
    encoded: DataFrame,
    vocabulary: _Vocabulary,
    arch: Architecture,
    syncs: int,
    seed: int,
) -> np.ndarray:
    """Train for one epoch. Each round of parameter averaging uses twice as many texts as the previous round."""
    texts = encoded.filter(~col("held_out")).select(
        "symbols", xxhash64("doc_id", "symbols").alias("draw")
    )
    num_buckets = 2**syncs - 1
    bucket = pmod(xxhash64("draw", lit(seed)), lit(num_buckets)) + 1

    def train_shard(weights: np.ndarray, rows: pa.Table) -> int:
        symbols, _ = unpack_ragged(rows["symbols"], arch.symbol_type)
        Gru(arch, weights).train(symbols, _LEARNING_RATE)
        return len(symbols)

    weights = arch.initial_weights(vocabulary.masses, seed)
    for round_buckets in (2**step for step in range(syncs)):
        num_shards = max(
            1,
            math.ceil(
                vocabulary.tokens * round_buckets / num_buckets / _TOKENS_PER_SHARD
            ),
        )
        weights = train_and_average(
            texts.filter(bucket.between(round_buckets, 2 * round_buckets - 1)),
            num_shards,
            weights,
            train_shard,
        )
    return weights


def score_documents(
    docs: DataFrame,
    held_out: Column,
    arch: Architecture = Architecture(),
    syncs: int = 3,
    seed: int = 0,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Train on all documents that are not `held_out`, then score every row by the log10 probability of its full text.

    Tokens are the ASCII-lowercased words plus an end token. Each output row has `doc_id`, `held_out`, the model's
    `score`, `n_tokens`, `n_known` (its tokens seen in training), the corpus-wide `train_tokens`, and `base_score`, a
    smoothed unigram baseline. Shards train in parallel, and their weights are averaged `syncs` times.

    A null or empty text consists of only the end token. A null `held_out` is treated as true. Duplicate rows are each
    trained on and scored, and other columns are ignored. If there are no training texts, the untrained model is used.
    Texts are never truncated, and an empty corpus returns no rows.
    """
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), is_held_out
    )
    blocks = DocumentBlocks(texts, block_bytes)
    counter = blocks.census()
    vocabulary = _build_vocabulary(texts.filter(~col("held_out")), counter, arch)
    encoded = stage(_encode(blocks, counter, vocabulary, arch))
    weights = docs.sparkSession.sparkContext.broadcast(
        _train(encoded, vocabulary, arch, syncs, seed)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols", 2 * SLICE_BYTES):
            symbol_log_probs = Gru(arch, weights.value).log_likelihoods(
                *unpack_ragged(batch["symbols"], arch.symbol_type)
            )
            scores = batch["score"].to_numpy() + symbol_log_probs / math.log(10)
            yield batch.drop_columns(["score", "symbols"]).append_column(
                "score", pa.array(scores)
            )

    return encoded.mapInArrow(score_batches, f"{_METRICS_SCHEMA}, score double")
