import logging
import random
from itertools import combinations

import pytest

from orderlake.llm import jaccard_join, overlap_join
from orderlake.llm.documents import read_table
from orderlake.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from orderlake.llm.overlap_join import choose_boundary, overlapping_pairs
from tests.llm.corpora import (
    make_corpus,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_rows, make_df


def brute_force(rows, shingle_words, percent):
    tokenized_docs = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_starts = [
        range(max(len(words) - shingle_words + 1, bool(words)))
        for words in tokenized_docs
    ]
    shingle_sets = [
        {tuple(words[i : i + shingle_words]) for i in starts}
        for words, starts in zip(tokenized_docs, shingle_starts)
    ]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= percent * len(shingle_sets[left] | shingle_sets[right]):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def make_near_duplicates(families: int, size: int) -> list[tuple[int, str]]:
    """Generate clusters in which each text is a small edit of an earlier one, so many pairs lie near the threshold."""
    rng, texts = random.Random(0), []
    for cluster_id in range(families):
        members = [
            random_text(
                100 + cluster_id, rng.choice([6, 15, 40, 120]), vocabulary=30
            ).split()
        ]
        while len(members) < size:
            words = list(rng.choice(members[-4:]))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(2)] = [
                    f"w{rng.randrange(30)}"
                ] * rng.randrange(2)
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "shingle_words, percent, subset_cost, long_list", [(4, 85, 1, 64), (1, 70, 0.3, 8)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, shingle_words, percent, subset_cost, long_list
):
    monkeypatch.setattr(jaccard_join, "_LONG_LIST", long_list)
    monkeypatch.setattr(overlap_join, "_TILE_ENTRIES", 4)
    # With four-word shingles, the first pair shares 17 of 20 (exactly 85%) and the second pair 16 of 19.
    threshold_rows = [
        (50, random_text(50, 23)),
        (51, random_text(50, 20)),
        (52, random_text(52, 22)),
        (53, random_text(52, 19)),
        (54, "two words"),
    ]
    rows = (
        edge_case_rows() + threshold_rows + make_near_duplicates(families=10, size=30)
    )
    groups_df = near_duplicate_groups(
        make_corpus(spark, rows), shingle_words, percent, 100_000, subset_cost
    )
    assert_rows(groups_df, brute_force(rows, shingle_words, percent))


def test_pivots_link_only_large_clusters_and_overlap_join_links_the_rest(
    spark, sample, monkeypatch
):
    original_links, link_dfs = jaccard_join._links, []

    def record_links(*args):
        link_dfs.append(original_links(*args))
        return link_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_links", record_links)
    large_cluster_df = make_df(
        spark,
        "doc_id long, text string",
        [(-i, f"{random_text(0, 200)} own{i}") for i in range(1, 301)],
    )
    docs_df = read_table(spark, sample, "documents").select("doc_id", "text")
    groups_df = near_duplicate_groups(docs_df.union(large_cluster_df), 4, 85)
    pivot_link_count, overlap_link_count = (df.count() for df in link_dfs)
    assert groups_df.filter("component_id = -300").count() == 300
    assert pivot_link_count == 299 and overlap_link_count > 0


def test_keeps_one_row_per_group(spark):
    rows = edge_case_rows() + [
        (30, random_text(7, 200)),
        (20, random_text(7, 199) + " changed"),
    ]
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {(None, random_text(1, 60)), rows[-3], rows[-2]},
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "subset_cost, boundaries", [(0, [12]), (4, range(2, 12)), (1e9, [0])]
)
def test_overlapping_pairs_are_independent_of_size_boundary(
    spark, monkeypatch, caplog, subset_cost, boundaries
):
    monkeypatch.setattr(overlap_join, "_TILE_ENTRIES", 3)
    rng = random.Random(1)
    sets = {set_id: set(rng.sample(range(40), 2 + set_id % 11)) for set_id in range(80)}
    group_by_set = {set_id: max(set_id, 30) for set_id in sets}
    rows = [
        (
            set_id,
            group_by_set[set_id],
            0,
            10 * len(elements),
            [(element, 0) for element in sorted(elements)],
        )
        for set_id, elements in sets.items()
    ]
    schema = "set long, group long, traits int, scan_cost long, elements array<struct<element: long, room: int>>"
    with caplog.at_level(logging.INFO, overlap_join.__name__):
        pairs_df = overlapping_pairs(
            make_df(spark, schema, rows),
            lambda left, right, room: room == 0,
            subset_cost,
        )
    assert caplog.records[0].args[0] in boundaries
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if group_by_set[a] != group_by_set[b] and len(sets[a] & sets[b]) > 1
    ]
    assert_rows(map(sorted, pairs_df.collect()), expected)


def test_choose_boundary_minimizes_total_cost():
    assert choose_boundary([(8, 50, 40), (2, 1, 9), (4, 7, 5), (6, 10, 90)]) == 6
    assert choose_boundary([(2, 9, 1)]) == choose_boundary([]) == 0
