"""Text quality classifier: a calibrated logistic regression on hashed word and character n-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from orderlake.llm.arrays import (
    SLICE_BYTES,
    ArrowColumn,
    slice_batches,
    lengths_to_offsets,
    row_sums,
    sum_by_key,
)
from orderlake.llm.averaging import train_and_average
from orderlake.llm.documents import select_ids_and_texts
from orderlake.llm.words import GOLDEN_GAMMA, Words
from orderlake.sources.scratch import stage

_FEATURE_BITS = 18
_WORD_GRAMS = (1, 2)
_CHARACTER_GRAMS = (1, 2, 3)
# A text's features need far more memory than its words. The row and feature indices must fit in 32 bits together.
_FEATURE_SLICE_BYTES = SLICE_BYTES // 8
_FEATURE_SLICE_ROWS = 2 ** (32 - _FEATURE_BITS) - 1
_NO_FEATURE = np.iinfo(np.uint32).max

_ROWS_PER_SHARD = 2500
_PASSES_PER_EPOCH = 3
_LEARNING_RATE = 2.0
_CALIBRATION_ONE_IN = 5


@dataclass(frozen=True)
class QualityModel:
    """Linear model in which the log-odds that a text is high quality are `features @ weights + bias`."""

    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"weights": [self.weights], "bias": [self.bias]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights, np.float32), row.bias)


def _ngram_feature_keys(
    values: np.ndarray, offsets: np.ndarray, ngram_sizes: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield one key per position that packs the row index and the hashed feature index."""
    row_bits = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(values) + 1, np.uint64)
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (hashes[:-1] + values[size - 1 :]) * GOLDEN_GAMMA
        if size in ngram_sizes:
            keys = row_bits[: len(hashes)] | (
                hashes >> np.uint64(64 - _FEATURE_BITS)
            ).astype(np.uint32)
            keys[row_bits[: len(hashes)] != row_bits[size - 1 :]] = _NO_FEATURE
            yield keys


def _extract_features(
    texts: ArrowColumn,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a sparse CSR matrix for each batch of texts, as feature indices, values and row offsets.

    Each value is the square root of the feature's relative frequency, so rows have unit L2 norm at any text length.
    """
    batches = pa.table({"text": texts}).to_batches(_FEATURE_SLICE_ROWS)
    for batch in slice_batches(batches, "text", _FEATURE_SLICE_BYTES):
        words = Words(batch["text"])
        strings = batch["text"].to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        ngram_keys = [
            *_ngram_feature_keys(words.fingerprints(), words.offsets, _WORD_GRAMS),
            *_ngram_feature_keys(
                code_points,
                lengths_to_offsets(np.fromiter(map(len, strings), int)),
                _CHARACTER_GRAMS,
            ),
        ]
        keys, counts = sum_by_key(np.concatenate(ngram_keys))
        offsets = np.searchsorted(
            keys, np.arange(len(strings) + 1, dtype=np.uint32) << _FEATURE_BITS
        )
        keys = keys[: offsets[-1]]
        counts = counts[: offsets[-1]]
        frequencies = counts / np.repeat(row_sums(counts, offsets), np.diff(offsets))
        yield keys & (2**_FEATURE_BITS - 1), np.sqrt(
            frequencies, dtype=np.float32
        ), offsets


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def margins(texts: ArrowColumn, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each text's feature vector with `weights`."""
    sums = [
        row_sums(weights[features] * values, offsets, np.float64)
        for features, values, offsets in _extract_features(texts)
    ]
    return np.concatenate([np.zeros(0), *sums])


def probabilities(texts: ArrowColumn, weights: np.ndarray, bias: float) -> np.ndarray:
    return _logistic(margins(texts, weights) + bias)


def _run_sgd(weights: np.ndarray, examples: pa.Table) -> int:
    """Update `weights` in place by SGD on the logistic loss and return the row count. The last weight is the bias."""
    rows = [
        (features[start:end], values[start:end])
        for features, values, offsets in _extract_features(examples["text"])
        for start, end in pairwise(offsets)
    ]
    labels = examples["label"].to_pylist()
    for pass_number in range(1, _PASSES_PER_EPOCH + 1):
        for (features, values), label in zip(rows, labels):
            step = (
                _LEARNING_RATE
                / pass_number
                * (label - _logistic(weights[features] @ values + weights[-1]))
            )
            weights[features] += step * values
            weights[-1] += step
    return len(rows)


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log-odds, using damped Newton steps.

    Labels are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999). A unit-variance
    Gaussian prior regularizes the slope towards 1 and the intercept towards 0.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ params) - targets * (design @ params)
        ).sum() + ((params - prior) ** 2).sum() / 2

    params = prior
    for _ in range(50):
        predictions = _logistic(design @ params)
        hessian = design.T * (predictions * (1 - predictions)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (predictions - targets) + params - prior
        )
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label: Column, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most `max_rows` labelled texts deterministically by hashing `doc_id`."""
    non_null_labels = labels.select(
        col("doc_id").cast("long"), label.cast("int").alias("label")
    ).dropna()
    consistent_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        consistent_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled_texts = select_ids_and_texts(docs).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_texts.groupBy("draw", "label").agg(F.min("text").alias("text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    epochs: int = 2,
    seed: int = 0,
) -> QualityModel:
    """Train on `labels`, whose `label` column marks some `doc_id`s as high quality (1) or low quality (0).

    The model is fitted to a sample of at most `max_rows` labelled documents. A fifth of the sample is held out for
    probability calibration, split by text hash so that duplicates stay in the same split. Null, unmatched and
    conflicting labels are ignored. Duplicate ids in `docs` are deduplicated by keeping the minimum text. If there are
    no labels, the model predicts 0.5 for every text.
    """
    examples = stage(
        _sample_training_examples(docs, labels, col(label), max_rows, seed)
    )
    is_held_out = pmod(xxhash64("text", lit(seed)), lit(_CALIBRATION_ONE_IN)) == 0
    num_shards = max(1, math.ceil(examples.count() / _ROWS_PER_SHARD))
    params = np.zeros(2**_FEATURE_BITS + 1, np.float32)
    for epoch in range(epochs):
        epoch_examples = examples.filter(~is_held_out).withColumn(
            "draw", xxhash64("draw", lit(epoch))
        )
        params = train_and_average(epoch_examples, num_shards, params, _run_sgd)
    weights, bias = params[:-1], float(params[-1])

    @arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        return pa.array(margins(texts, weights) + bias)

    held_out = (
        examples.filter(is_held_out)
        .select(margin_udf("text").alias("margin"), "label")
        .toArrow()
        .sort_by("margin")
    )
    slope, intercept = platt_scaling(
        held_out["margin"].to_numpy(), held_out["label"].to_numpy()
    )
    return QualityModel(weights * np.float32(slope), bias * slope + intercept)
