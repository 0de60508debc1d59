import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.llm import frequency_ranks, pair_tiles
from orderlake.llm.collocations import find_frequent_phrases, rank_collocations
from orderlake.llm.pair_tiles import (
    MAX_ID,
    encode_pair_addresses,
    count_pairs,
    decode_pair_address,
)
from orderlake.llm.queries import phrase_collocations
from tests.llm.corpora import make_corpus, lower_ascii, edge_case_rows, random_text
from tests.support import assert_rows, make_df, query

DOCS_SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, max_words, min_count, limit):
    for lang in {"und" if row[2] is None else row[2] for row in rows}:
        counts = Counter()
        for text in (
            row[1] for row in rows if ("und" if row[2] is None else row[2]) == lang
        ):
            for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
                words = tuple(re.findall(r"[^\x20\x09]+", segment))
                for size in range(1, max_words + 1):
                    counts.update(
                        words[i : i + size] for i in range(len(words) - size + 1)
                    )
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        nested_phrases = {
            words[start:end]
            for words, count in candidates.items()
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
            if end - start < len(words) and 100 * count >= 80 * counts[words[start:end]]
        }
        scored = []
        for words in candidates.keys() - nested_phrases:
            splits = [
                (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            ]
            scores = [
                2_000_000 * counts[words] // sum(split_counts)
                for split_counts in splits
            ]
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    *splits[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:limit], 1))


def make_phrase_docs(seed: int) -> list[tuple]:
    """Generate synthetic documents with fixed phrases, runs of a repeated word, and every kind of separator."""
    rng = random.Random(seed)
    parts = [
        "New York",
        "new york city hall",
        "la la la la la",
        "É a",
        "é \uffee",
        "é \U0001f9ea",
        "x\xa0y z",
    ]
    parts += [f"w{i}" for i in range(12)]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", " . "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(80))
        for _ in range(120)
    ]
    return [
        (doc_id, text, rng.choice(["en", "en", "a b", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("weighted", [False, True])
def test_dense_and_sparse_tiles_produce_same_counts(monkeypatch, weighted):
    rng = np.random.default_rng(0)
    left, right = (np.minimum(rng.zipf(1.1, 200_000), MAX_ID) for _ in range(2))
    addresses = encode_pair_addresses(left, right)
    weights = rng.integers(1, 2**30, len(left)) if weighted else None
    expected = Counter()
    for i, address in enumerate(addresses.tolist()):
        expected[address] += int(weights[i]) if weighted else 1
    for dense_entries in (200, 4096, 10**9):
        monkeypatch.setattr(pair_tiles, "_DENSE_ENTRIES", dense_entries)
        assert sorted(zip(*count_pairs(addresses, weights))) == sorted(expected.items())


def test_pair_address_decodes_to_original_ids(spark):
    pairs = [(1, 1), (255, 256), (70_000, 3), (MAX_ID, 2**31), (2**31, MAX_ID)]
    addresses_df = make_df(
        spark, "address long", zip(encode_pair_addresses(*np.array(pairs).T).tolist())
    )
    assert_rows(addresses_df.select(*decode_pair_address(col("address"))), pairs)


def test_edge_case_texts_match_brute_force(spark):
    rows = (
        make_phrase_docs(0)
        + [(*row, "odd") for row in edge_case_rows()]
        + [(0, random_text(5, 20_000, vocabulary=400), "wide")] * 2
    )
    result_df = rank_collocations(
        find_frequent_phrases(
            make_corpus(spark, rows, DOCS_SCHEMA), 5, 3, block_bytes=20_000
        ),
        1200,
    )
    assert_rows(result_df, brute_force(rows, 5, 3, 1200))


def test_multi_hop_counts_match_brute_force(spark_at_scale, monkeypatch):
    monkeypatch.setattr(frequency_ranks, "_ENTRIES_PER_NODE", 300)
    monkeypatch.setattr(frequency_ranks, "_MOST_PARCELS", 4)
    rows = make_phrase_docs(1)
    result_df = rank_collocations(
        find_frequent_phrases(
            make_corpus(spark_at_scale, rows, DOCS_SCHEMA), 3, 2, block_bytes=5000
        ),
        40,
    )
    assert_rows(result_df, brute_force(rows, 3, 2, 40))


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, ". .", "en"), (2, "too rare", "en")]]
)
def test_corpus_without_frequent_words_returns_no_phrases(spark, rows):
    assert (
        rank_collocations(
            find_frequent_phrases(make_corpus(spark, rows, DOCS_SCHEMA), max_words=3)
        ).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = list(
        brute_force(
            query(sample, "SELECT doc_id, text, lang FROM documents"), 4, 30, 2000
        )
    )
    assert expected
    assert_rows(phrase_collocations(spark, sample), expected)
