import random
from hashlib import sha256
from os.path import commonprefix

import pytest

from orderlake.llm import line_dedup, queries, suffix_array
from orderlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, split_words
from tests.support import assert_rows, make_df


def brute_force(rows, min_lines, min_chars):
    seen_suffixes = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        removed_indices, longest_run = set(), 0
        for start in range(len(nonblank_indices)):
            suffix = tuple(lines[index] for index in nonblank_indices[start:])
            run = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=(),
            )
            if len(run) >= min_lines or len("".join(run)) >= min_chars:
                removed_indices, longest_run = removed_indices | set(
                    nonblank_indices[start : start + len(run)]
                ), max(longest_run, len(run))
            seen_suffixes.append(suffix)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, cleaned_text, len(lines), sorted(removed_indices), longest_run


def test_suffix_array_matches_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "SLICE_BITS", 3)
    monkeypatch.setattr(suffix_array, "_RADIX", 4)
    rng = random.Random(0)
    segments = [
        [1] * 13,
        [0, 1] * 6,
        *(rng.choices(range(3), k=rng.randrange(1, 10)) for _ in range(30)),
    ]
    suffixes = {
        (segment_id // 2, 100 * (segment_id % 2) + start): tuple(symbols[start:])
        for segment_id, symbols in enumerate(segments)
        for start in range(len(symbols))
    }
    rows = [(*location, suffix[0]) for location, suffix in suffixes.items()]
    result = suffix_array.suffix_array(
        make_df(spark, "sequence long, position int, symbol long", rows)
    )
    sorted_suffixes = sorted(suffixes.values())
    distinct_suffixes = sorted(set(suffixes.values()))
    assert_rows(
        result.suffixes,
        [
            (*location, sorted_suffixes.index(suffix))
            for location, suffix in suffixes.items()
        ],
    )
    adjacent_pairs = zip(distinct_suffixes, [(), *distinct_suffixes])
    assert_rows(
        result.entries,
        [
            (sorted_suffixes.index(a), len(a), len(commonprefix([a, b])))
            for a, b in adjacent_pairs
        ],
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_random_documents_match_brute_force(spark, monkeypatch, min_lines):
    monkeypatch.setattr(line_dedup, "SLICE_BITS", 2)
    rng = random.Random(1)
    lines = ["a", "b", "c", "a ", "four", "a long line", "", " \t"]
    texts = [rng.choices([*lines, f"own {i}"], k=rng.randrange(11)) for i in range(120)]
    rows = list(enumerate(map("\n".join, texts + texts[:10])))
    assert_rows(
        remove_repeated_lines(make_corpus(spark, rows), min_lines, min_chars=8),
        brute_force(rows, min_lines, 8),
    )


def test_removes_longest_match_with_any_earlier_occurrence(spark):
    long_line = "L" * 60
    rows = [(1, f"{long_line}\nx"), (2, f"{long_line}\ns"), (3, f"{long_line}\ns")]
    cleaned_df = remove_repeated_lines(make_corpus(spark, rows), min_lines=2).select(
        "doc_id", "text", "longest_run"
    )
    assert_rows(cleaned_df, [(*rows[0], 0), (2, "s", 1), (3, "", 2)])


def test_keeps_short_footer_only_in_first_document(spark, tmp_path):
    # The pages and their footer are synthetic test data.
    rows = [(doc_id, f"page {doc_id}\nBack to top") for doc_id in range(40)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 0, rows[0][1]),
        *((doc_id, 1, f"page {doc_id}") for doc_id in range(1, 40)),
    ]
    result_df = queries.repeated_lines(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "kept_sha256"
    )
    assert_rows(
        result_df,
        [
            (doc_id, num_removed, sha256(text.encode()).hexdigest())
            for doc_id, num_removed, text in expected
        ],
    )


@pytest.mark.parametrize(
    "min_lines, left", [(1, "yes\nno\nmaybe"), (2, "yes\nno\nyes\nmaybe")]
)
def test_handles_edge_case_rows(spark, min_lines, left):
    rows = edge_case_rows() + [
        (10, "yes\nno\nyes\nmaybe"),
        (11, "head\nyes\n\nno\ntail"),
    ]
    expected_changes = {
        (None, random_text(1, 60)): "",
        rows[-2]: left,
        rows[-1]: "head\n\ntail",
    }
    cleaned_df = remove_repeated_lines(make_corpus(spark, rows), min_lines).select(
        "doc_id", "text"
    )
    assert_rows(
        cleaned_df, [(row[0], expected_changes.get(row, row[1] or "")) for row in rows]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
