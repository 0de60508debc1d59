"""Tests for secret scanning and redaction. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
import unittest
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from orderlake.llm.character_models import (
    _ALPHABET,
    _NUM_SYMBOLS,
    _log_probabilities,
    train_randomness_model,
)
from orderlake.llm.documents import read_table
from orderlake.llm.queries import secret_findings
from orderlake.llm.secret_samples import labelled_samples
from orderlake.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows, make_df, physical_plan, query

FAKE_SECRET = "q8Zr3LmX0vTb7KwJd2YhN5sPe9"


def rule_spans(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, tiny):
    return train_randomness_model(
        labelled_samples(read_table(spark, tiny, "documents"))
    )


def test_rule_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "\u017fecret",
        "secret:",
        " = ",
        *"=:\"' \t\né\U0001f9ea",
    ]
    fragments += [
        "AKIA",
        "AKIA12345678901",
        "0123456789abcdef",
        "1234567",
        "8",
        "x.y",
        FAKE_SECRET,
    ]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(100, 400)
    ]
    rows += [
        (400, "token=secret: abcdefgh"),
        (401, "\U0001f9ea token=12345678 " * 30_000),
    ]
    findings = scan_secrets(make_corpus(spark, rows), model).collect()
    rule_findings = [
        (row[0], [(s.kind, s.start, s.end) for s in row.spans if s.kind != "random"])
        for row in findings
    ]
    assert_rows(rule_findings, [(doc_id, rule_spans(text)) for doc_id, text in rows])


def test_model_distinguishes_held_out_keys_from_real_identifiers(spark, model):
    rng = random.Random(1)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(1000)
    ]
    identifiers = {
        name
        for namespace in (DataFrame, F, unittest.TestCase, pytest, __builtins__)
        for name in dir(namespace)
    }
    identifiers = [name for name in identifiers if len(name) >= 16]
    assert len(identifiers) > 100
    findings = scan_secrets(
        make_corpus(
            spark, [(1, key) for key in keys] + [(0, name) for name in identifiers]
        ),
        model,
    )
    detection_rates = dict(
        findings.groupBy("doc_id").agg(avg(F.size("spans"))).collect()
    )
    assert detection_rates[1] > 0.97 and detection_rates[0] < 0.02


def test_score_is_log_likelihood_ratio_of_markov_chains(spark):
    for counts in ({}, {1: 5, _NUM_SYMBOLS + 2: 7, _NUM_SYMBOLS + 60: 1}):
        probabilities = list(map(math.exp, _log_probabilities(counts)))
        transition_matrix = [
            probabilities[start : start + _NUM_SYMBOLS]
            for start in range(0, len(probabilities), _NUM_SYMBOLS)
        ]
        assert list(map(sum, transition_matrix)) == pytest.approx([1] * _NUM_SYMBOLS)
    samples = [("abab", True), ("aa", False), ("", True), (None, False), ("bb", None)]
    trained = train_randomness_model(
        make_df(spark, "sample string, is_random boolean", samples)
    )
    start_a = 1
    a_a = _NUM_SYMBOLS + 1
    a_b = _NUM_SYMBOLS + 2
    b_a = 2 * _NUM_SYMBOLS + 1
    random_log_probs = _log_probabilities({start_a: 1, a_b: 2, b_a: 1})
    natural_log_probs = _log_probabilities({start_a: 1, a_a: 1})
    expected = sum(
        random_log_probs[transition] - natural_log_probs[transition]
        for transition in (start_a, a_a, a_b)
    )
    scores = (
        spark.range(1)
        .select(
            *[trained.score(lit(text).cast("string")) for text in ("aab", "", None)]
        )
        .first()
    )
    assert list(scores) == [pytest.approx(expected, abs=1e-3), 0, None]


def test_score_sums_all_transitions_for_any_string_length(spark, model):
    def compute_expected_score(text):
        symbols = [0, *(_ALPHABET.find(character) + 1 for character in text)]
        return sum(
            model.log_ratios[prev * _NUM_SYMBOLS + curr]
            for prev, curr in pairwise(symbols)
        )

    rng = random.Random(4)
    characters = _ALPHABET + "é\U0001f9ea\r\n"
    texts = [
        "".join(rng.choices(characters, k=size))
        for size in (1, 2, 1023, 1024, 1025, 2048, 2049, 300_000)
    ]
    scores = make_corpus(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    assert_rows(scores, enumerate(map(compute_expected_score, texts)))


def test_model_skips_spans_covered_by_rules_and_all_spans_are_redacted(spark, model):
    expected_by_text = {
        f"é {FAKE_SECRET}, getDefaultConnectionTimeout": (
            [("random", 2, 28)],
            "é #, getDefaultConnectionTimeout",
        ),
        f"token: {FAKE_SECRET}.": ([("assign", 7, 34)], "token: #"),
        f"AKIA7Q2M9X4T1B8Zq{FAKE_SECRET} end": (
            [("access", 0, 16), ("random", 0, 43)],
            "# end",
        ),
        "nothing": ([], "nothing"),
        None: ([], None),
    }
    docs = make_corpus(spark, enumerate(expected_by_text))
    actual_spans = [
        [(s.kind, s.start, s.end) for s in row.spans]
        for row in sorted(scan_secrets(docs, model).collect())
    ]
    redacted = redact_secrets(docs, model, marker="#")
    assert redacted.dtypes == docs.dtypes
    assert list(
        zip(actual_spans, (row.text for row in redacted.orderBy("doc_id").collect()))
    ) == list(expected_by_text.values())


def test_detects_keys_in_long_paths_without_flagging_plain_paths(spark, model):
    rng = random.Random(2)
    names = [name for name in dir(DataFrame) if name.isalpha()]
    paths = ["/".join(rng.sample(names, 12)) for _ in range(300)]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in paths
    ]
    rows = [
        (len(path) + 3, f"\U0001f9ea {path}/{key}/raw")
        for path, key in zip(paths, keys)
    ]
    findings = scan_secrets(make_corpus(spark, rows), model).collect()
    assert sum(
        any(span.start <= key_start <= span.end - 24 for span in spans)
        for key_start, spans in findings
    ) > 0.97 * len(paths)
    assert scan_secrets(make_corpus(spark, enumerate(paths)), model).where(
        "size(spans) > 0"
    ).count() < 0.02 * len(paths)


def test_redacts_exact_spans_in_long_texts_with_many_secrets(spark, model):
    rng = random.Random(3)
    gaps = [
        "".join(rng.choices("é\U0001f9ea \r\n", k=size))
        for size in (0, 1009, 1023, 1024, 1025, 5000, 3)
    ]
    texts = ["token=12345678".join(gaps), "\U0001f9ea token=12345678" * 60_000]
    expected = [
        (doc_id, text.replace("12345678", "#")) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        redact_secrets(make_corpus(spark, enumerate(texts)), model, marker="#").select(
            "doc_id", "text"
        ),
        expected,
    )


def test_training_on_empty_corpus_returns_usable_model(spark):
    untrained = train_randomness_model(labelled_samples(make_corpus(spark, [])))
    assert scan_secrets(make_corpus(spark, []), untrained).collect() == []
    assert (
        len(
            scan_secrets(make_corpus(spark, [(1, FAKE_SECRET)]), untrained)
            .first()
            .spans
        )
        == 1
    )


def test_sample_findings_match_rules_without_python_udfs_or_shuffle(spark, sample):
    findings = secret_findings(spark, sample)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(findings))
    texts = dict(query(sample, "SELECT doc_id, text FROM documents"))
    actual = findings.collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = rule_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
            and row.spans == serialized_spans
        )


def test_findings_list_whole_matches_sorted_by_start_offset(spark, tmp_path):
    expected_by_text = {
        "\U0001f9ea Token = '12345678'": "assign:2:19",
        "0" * 31 + "apikey=12345678": "hex:0:32,assign:31:46",
        "secret:AKIA000000000000": "assign:0:23,access:7:23",
        "token=1234567": "",
        None: "",
    }
    make_corpus(spark, enumerate(expected_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = (
        secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
    )
    assert findings.collect() == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected_by_text.values()
    ]
