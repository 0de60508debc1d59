import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm import averaging, lm_scoring
from orderlake.llm.arrays import lengths_to_offsets
from orderlake.llm.gru import END_TOKEN_ID, Architecture, Gru
from orderlake.llm.lm_scoring import score_documents
from orderlake.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_corpus,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_rows

SMALL_ARCHITECTURE = Architecture(
    hidden=3, embedding=2, word_classes=2, class_size=3, rare_classes=2, window=4
)


@pytest.fixture
def model():
    num_weights = len(SMALL_ARCHITECTURE.initial_weights(np.ones(8), seed=0))
    return Gru(SMALL_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, num_weights))


def reference_log_likelihood(model, token_ids):
    """Compute the log-likelihood with the standard GRU equations, one token at a time."""
    layers, state, total = SMALL_ARCHITECTURE.layers(model.weights), np.zeros(3), 0.0
    for input_id, target_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = (
            layers["input"] @ layers["embedding"][input_id] + layers["bias"][:, 0]
        )
        hidden_proj = layers["recurrent"] @ state
        reset, update = np.split(
            1 / (1 + np.exp(-2 * (input_proj[:6] + hidden_proj[:6]))), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        class_probs, word_probs = (
            np.exp(layers[name] @ np.append(state, 1)) for name in ("classes", "words")
        )
        class_probs = class_probs / class_probs.sum()
        word_probs = word_probs / word_probs.sum(axis=1, keepdims=True)
        total += math.log(
            np.append(class_probs[:2, None] * word_probs, class_probs[2:])[target_id]
        )
    return total


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 8, (2, 5, 6), np.uint16)
    state = rng.normal(0, 0.5, (3, 6))
    _, gradient, _ = model.gradient(inputs, targets, state)

    def compute_loss(delta):
        return Gru(SMALL_ARCHITECTURE, model.weights + delta).gradient(
            inputs, targets, state
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_hidden_state_persists_within_and_resets_between_sequences(model):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 8, length), END_TOKEN_ID]
        for length in (0, 1, 3, 4, 5, 0, 17, 40, 101)
    ]
    scores = model.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(model, token_ids) for token_ids in sequences]
    )


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(2, "only held out")], []],
    ids=["odd", "no training", "empty"],
)
def test_unigram_counts_cover_all_training_texts(spark, rows):
    tokenized_docs = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    held_out = [doc_id is None or doc_id % 2 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            row[0],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for row, tokens, is_held_out in zip(rows, tokenized_docs, held_out)
    ]
    scored_rows = score_documents(
        make_corpus(spark, rows), col("doc_id") % 2 == 0, syncs=1, block_bytes=60_000
    ).collect()
    assert_rows([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_word_order_is_learned_across_shards(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_SHARD", 20_000)
    monkeypatch.setattr(averaging, "_FAN_IN", 2)
    rng = random.Random(0)
    cyclic_sequences = [
        [f"n{(start + step) % 20}" for step in range(40)]
        for start in rng.choices(range(20), k=2000)
    ]
    rows = list(
        enumerate(
            map(" ".join, [rng.sample(cyclic_sequences[0], 40), *cyclic_sequences])
        )
    )
    shuffled, ordered = (
        score_documents(make_corpus(spark, rows), col("doc_id") < 2, syncs=2)
        .orderBy("doc_id")
        .head(2)
    )
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    held_out_df = language_model_scores(spark, sample).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def symbols_and_rare_scores(texts, training_texts, architecture):
    """Yield each text's token ids and the count-based log10 probability of its rare words within their classes."""

    def tokenize(text):
        return lm_scoring._tokens(pa.array([text]))[0].view(np.int64).tolist()

    def get_rare_class(token):
        return (token & 0xFF) % architecture.rare_classes

    counts = Counter(token for text in training_texts for token in tokenize(text))
    ranked_tokens = sorted(
        counts, key=lambda token: (token != 0, -counts[token], token)
    )
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(ranked_tokens[: architecture.words])
    }
    class_totals = [0.1] * architecture.rare_classes
    for token in ranked_tokens[architecture.words :]:
        class_totals[get_rare_class(token)] += counts[token] + 0.1
    for doc_tokens in map(tokenize, texts):
        rare_log_probs = [
            math.log10((counts[token] + 0.1) / class_totals[get_rare_class(token)])
            for token in doc_tokens
            if token not in vocabulary
        ]
        yield [
            vocabulary.get(token, architecture.words + get_rare_class(token))
            for token in doc_tokens
        ], sum(rare_log_probs)


def test_score_is_sum_of_network_and_rare_word_scores(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_train", lambda *_: model.weights)
    texts = [random_text(seed, 3 * seed, vocabulary=10 + seed) for seed in range(12)]
    scored_rows = (
        score_documents(
            make_corpus(spark, enumerate(texts)), col("doc_id") >= 9, SMALL_ARCHITECTURE
        )
        .orderBy("doc_id")
        .collect()
    )
    encoded_docs = symbols_and_rare_scores(texts, texts[:9], SMALL_ARCHITECTURE)
    expected = [
        reference_log_likelihood(model, token_ids) / math.log(10) + rare_score
        for token_ids, rare_score in encoded_docs
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_token_ids_beyond_16_bits_do_not_overflow(spark, monkeypatch):
    architecture = Architecture(
        hidden=2, embedding=2, word_classes=260, class_size=256, rare_classes=2
    )
    num_weights = len(
        architecture.initial_weights(np.ones(architecture.words + 2), seed=0)
    )
    weights = np.random.default_rng(0).normal(0, 0.7, num_weights)
    monkeypatch.setattr(lm_scoring, "_train", lambda *_: weights)
    texts = [
        " ".join(f"w{i}" for i in range(start, 70_000, 700)) for start in range(700)
    ]
    scored_rows = (
        score_documents(make_corpus(spark, enumerate(texts)), lit(False), architecture)
        .orderBy("doc_id")
        .collect()
    )
    sequences, rare_scores = zip(*symbols_and_rare_scores(texts, texts, architecture))
    network_scores = Gru(architecture, weights).log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        network_scores / math.log(10) + rare_scores
    )


def test_holds_out_ten_percent_of_ids_by_checksum(spark, tiny):
    rows = language_model_scores(spark, tiny).collect()
    assert [row.held_out for row in rows] == [
        crc32(str(row.doc_id).encode()) % 10 == 0 for row in rows
    ]
