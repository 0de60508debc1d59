from collections import Counter
from itertools import groupby

import pytest

from orderlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, split_words
from tests.support import assert_rows, physical_plan


def brute_force(rows, window):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped_text, [
            (span[0], len(span)) for span in removed_spans
        ]


def run_substring_dedup(spark, rows, window, **options):
    result = remove_repeated_passages(make_corpus(spark, rows), window, **options)
    return [
        (*row[:4], [tuple(span) for span in row.removed_spans])
        for row in result.collect()
    ]


def test_removes_all_occurrences_and_respects_document_boundaries(spark):
    rows = [
        (1, "a b c d x"),
        (2, "y a\nb  c d"),
        (3, "a b"),
        (4, "c d"),
        (5, "A b c d"),
        (6, "p q p q p q r"),
    ]
    assert_rows(
        run_substring_dedup(spark, rows, 4, shortest_level=1),
        [
            (1, 5, 4, "x", [(0, 4)]),
            (2, 5, 4, "y", [(1, 4)]),
            (3, 2, 0, "a b", []),
            (4, 2, 0, "c d", []),
            (5, 4, 0, "A b c d", []),
            (6, 7, 6, "r", [(0, 6)]),
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(1, random_text(0, 99))], []],
    ids=["odd", "no repeat", "empty"],
)
def test_edge_case_corpora_match_brute_force(spark, rows):
    assert_rows(
        run_substring_dedup(spark, rows, 35, block_bytes=40_000), brute_force(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 7, 13, 16])
def test_random_repeats_match_brute_force_across_window_sizes(spark, window):
    rows = [(seed, random_text(seed, seed * 3, vocabulary=2)) for seed in range(60)]
    assert_rows(
        run_substring_dedup(spark, rows, window, shortest_level=2, block_bytes=3000),
        brute_force(rows, window),
    )


def test_keeps_repeated_passage_shorter_than_window(spark):
    rows = [
        (size, f"<{size}{copy} {random_text(size, size)} >{size}{copy}")
        for size in (34, 35)
        for copy in (0, 1)
    ]
    assert sorted(row[2] for row in run_substring_dedup(spark, rows, 35)) == [
        0,
        0,
        35,
        35,
    ]


def test_all_levels_reuse_one_text_shuffle(spark, tiny):
    result = remove_repeated_passages(
        spark.read.parquet(f"{tiny}/documents.parquet")
    ).select("n_removed")
    result.collect()
    assert physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
