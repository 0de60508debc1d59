from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, col, count_if, lit, sha2, xxhash64

from orderlake.llm import bloom
from orderlake.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows

SKEWED_ROWS = list(
    enumerate(["same"] * 1000 + [f"text {i % 1950}" for i in range(2000)])
)


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "rows, max_bytes",
    [
        (edge_case_rows(), MAX_FILTER_BYTES),
        ([], MAX_FILTER_BYTES),
        (SKEWED_ROWS, MAX_FILTER_BYTES),
        (SKEWED_ROWS, 16),
    ],
    ids=["odd", "empty", "hot", "full filter"],
)
def test_keeps_one_row_per_distinct_text(spark, rows, max_bytes):
    docs_df = make_corpus(spark, rows)
    expected = list(brute_force(rows))
    assert_rows(find_exact_duplicates(docs_df, max_bytes), expected)
    deduplicated_df = drop_exact_duplicates(docs_df, max_bytes)
    assert deduplicated_df.dtypes == docs_df.dtypes
    digests_df = deduplicated_df.select("doc_id", sha2(coalesce("text", lit("")), 256))
    assert_rows(
        digests_df,
        [(doc_id, digest) for doc_id, _, _, is_kept, digest in expected if is_kept],
    )


def test_deduplication_is_case_and_whitespace_sensitive(spark):
    rows = [(1, "a b"), (2, "A b"), (3, "a  b"), (4, "a b "), (5, "a b")]
    assert_rows(
        drop_exact_duplicates(make_corpus(spark, rows)).select("doc_id"),
        [(2,), (3,), (4,), (5,)],
    )


@pytest.mark.parametrize("max_bytes", [MAX_FILTER_BYTES, 2**17])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(bloom, "_WORDS_PER_RANGE", 10_000)
    df = spark.range(100_000).union(spark.range(2000))
    candidates_df = df.filter(bloom.possibly_repeated(df, xxhash64("id"), max_bytes))
    true_positives, false_positives = candidates_df.select(
        count_if(col("id") < 2000), count_if(col("id") >= 2000)
    ).first()
    assert true_positives == 4000 and false_positives < 300
