import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.documents import read_table
from orderlake.llm.quality_model import (
    QualityModel,
    _extract_features,
    platt_scaling,
    train_quality_model,
)
from orderlake.llm.quality_rules import Thresholds, assess_quality, drop_low_quality
from orderlake.llm.words import GOLDEN_GAMMA, Words
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, split_words
from tests.support import assert_rows, make_df, physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_model(
        make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )


@pytest.fixture(scope="module")
def trained(spark, sample):
    labels = read_table(spark, sample, "labels")
    return train_quality_model(
        read_table(spark, sample, "documents"), labels.filter("doc_id % 3 > 0")
    )


BOUNDARY_CASES = [
    (20, random_text(5, 49)),
    (21, random_text(5, 50)),
    (22, f"{random_text(6, 15)} {random_text(7, 30)} {random_text(6, 15)}"),
    (23, f"{random_text(6, 15)} {random_text(7, 29)} {random_text(6, 15)}"),
    (24, "a\n\n \n \na\na \na\r\n#*$%&|<>!\na"),
]


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows() + BOUNDARY_CASES, [(1, None)], []],
    ids=["odd", "no text", "empty"],
)
def test_only_heuristic_rules_apply_without_labels(spark, untrained, rows):
    docs = make_corpus(spark, rows)
    expected = [brute_force(*row) for row in rows]
    assert_rows(assess_quality(docs, untrained), [(*row, 0.5) for row in expected])
    filtered = drop_low_quality(docs, untrained)
    assert filtered.dtypes == docs.dtypes
    assert_rows(
        filtered.select("doc_id", "text"),
        [row for row, assessment in zip(rows, expected) if assessment[-1]],
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample, trained):
    scored = assess_quality(read_table(spark, sample, "documents"), trained)
    held_out = scored.join(
        read_table(spark, sample, "labels").filter("doc_id % 3 = 0"), "doc_id"
    ).filter("n_words >= 50")
    probabilities, labels = np.array(
        held_out.select("probability", "quality").collect()
    ).T
    assert ((probabilities >= 0.5) == labels).mean() > 0.97
    assert ((probabilities - labels) ** 2).mean() < 0.02


def test_filter_scores_each_text_once_without_shuffle(spark, sample, trained):
    docs = read_table(spark, sample, "documents")
    plan = physical_plan(drop_low_quality(docs, trained))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert drop_low_quality(docs, trained, Thresholds(min_probability=1.1)).isEmpty()


def test_training_ignores_invalid_and_duplicate_labels(spark):
    # Use uppercase text as synthetic low-quality documents.
    rows = [
        (
            doc_id,
            random_text(doc_id, 60) if doc_id % 2 else random_text(doc_id, 60).upper(),
        )
        for doc_id in range(60)
    ]
    valid_labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    invalid_labels = [
        (None, 1),
        (41, None),
        (42, 1),
        (42, 0),
        (999, 0),
        *valid_labels[:5],
    ]
    clean_model = train_quality_model(
        make_corpus(spark, rows), make_df(spark, LABELS_SCHEMA, valid_labels)
    )
    noisy_docs = make_corpus(spark, [*rows, *rows[:9], (None, None)])
    noisy_model = train_quality_model(
        noisy_docs, make_df(spark, LABELS_SCHEMA, valid_labels + invalid_labels)
    )
    assert np.array_equal(clean_model.weights, noisy_model.weights)
    assert_rows(
        drop_low_quality(make_corpus(spark, rows), clean_model).select(
            "doc_id", "text"
        ),
        rows[1::2],
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(-(0.4 * scores - 1)))
    assert platt_scaling(scores, labels.astype(float)) == pytest.approx(
        (0.4, -1), abs=0.05
    )


def test_model_save_load_round_trip(spark, trained, tmp_path):
    trained.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert (
        np.array_equal(loaded.weights, trained.weights) and loaded.bias == trained.bias
    )


def test_features_are_hashed_ngrams_per_document():
    def hash_ngram(ngram):
        hash_value = 0
        for value in ngram:
            hash_value = (hash_value + value) * int(GOLDEN_GAMMA) % 2**64
        return hash_value >> 46

    texts = [text or "" for _, text in edge_case_rows()]
    actual = [
        dict(zip(features[start:end].tolist(), values[start:end].tolist()))
        for features, values, offsets in _extract_features(pa.array(texts))
        for start, end in zip(offsets, offsets[1:])
    ]
    for text, features in zip(texts, actual, strict=True):
        ngram_inputs = [
            (Words(pa.array([text])).fingerprints().tolist(), (1, 2)),
            (list(map(ord, text)), (1, 2, 3)),
        ]
        ngrams = (
            tokens[i : i + n]
            for tokens, sizes in ngram_inputs
            for n in sizes
            for i in range(len(tokens) - n + 1)
        )
        feature_counts = Counter(map(hash_ngram, ngrams))
        total = feature_counts.total()
        assert features == pytest.approx(
            {
                feature: (count / total) ** 0.5
                for feature, count in feature_counts.items()
            }
        )
