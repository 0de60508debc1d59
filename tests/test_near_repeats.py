"""Tests for near-duplicate name detection. All names are synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import hexdigits

import pytest

from orderlake.operators import edit_distance
from orderlake.operators.edit_distance import edit_distance_pairs
from orderlake.quality.near_repeats import similar_customer_names
from tests.support import assert_rows, make_df, physical_plan, query


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_pairs(texts, max_edits):
    for (left_id, left_text), (right_id, right_text) in combinations(
        sorted(texts.items()), 2
    ):
        if abs(len(left_text) - len(right_text)) <= max_edits:
            distance = (
                0 if left_text == right_text else levenshtein(left_text, right_text)
            )
            yield from [(left_id, right_id, distance)] * (distance <= max_edits)


@pytest.mark.parametrize("max_edits, comparisons", [(0, 64), (1, 1), (2, 4), (3, 64)])
def test_edit_distance_pairs_match_brute_force(
    spark, monkeypatch, max_edits, comparisons
):
    monkeypatch.setattr(edit_distance, "_COMPARISONS_PER_ENTRY", comparisons)
    monkeypatch.setattr(edit_distance, "_TILE_ENTRIES", 7)
    rng = random.Random(max_edits)
    stems = [
        "".join(rng.choices("abé\U0001f697", k=rng.randrange(7))) for _ in range(240)
    ]
    texts = dict(
        enumerate(rng.choice(["{}", "{} ltd", "car {}"]).format(stem) for stem in stems)
    )
    pairs_df = edit_distance_pairs(
        make_df(spark, "id long, text string", [*texts.items(), (-1, None)]), max_edits
    )
    assert_rows(pairs_df, brute_force_pairs(texts, max_edits))


def test_long_common_prefix_does_not_cause_all_pairs_comparison(
    spark_at_scale, monkeypatch
):
    original_near_pairs = edit_distance._near_pairs
    comparisons = []
    rng = random.Random(0)

    def near_pairs_spy(entries, max_edits):
        comparisons.append(
            entries.filter("probes").groupBy().sum("indexed").first()[0] or 0
        )
        return original_near_pairs(entries, max_edits)

    monkeypatch.setattr(edit_distance, "_near_pairs", near_pairs_spy)
    names = [f"customer#{rng.getrandbits(32):08x}" for _ in range(5000)]
    texts_df = make_df(
        spark_at_scale, "id long, text string", enumerate([*names, names[0][:-1]])
    )
    pairs_df = edit_distance_pairs(texts_df, 1)
    ids = {name: i for i, name in enumerate(names)}
    variants = (
        (name, name[:i] + char + name[i + 1 :])
        for name in names
        for i in range(9, 17)
        for char in hexdigits
    )
    incidental_pairs = [
        (ids[name], ids[variant], 1)
        for name, variant in variants
        if ids[name] < ids.get(variant, -1)
    ]
    assert_rows(pairs_df, [(0, 5000, 1), *incidental_pairs])
    assert sum(comparisons) < 10 * len(names)
    assert "Cartesian" not in physical_plan(
        pairs_df
    ) and "NestedLoop" not in physical_plan(pairs_df)


@pytest.mark.parametrize(
    "folder, session",
    [("tiny", "spark"), ("awkward", "spark_at_scale"), ("empty", "spark")],
)
def test_similar_name_groups_match_brute_force(request, source_of, folder, session):
    names = dict(
        query(
            request.getfixturevalue(folder),
            "SELECT c_custkey, c_name FROM src_customer",
        )
    )
    if names:
        names |= enumerate(
            [" Acme ", "ACME", "acne", "acnes", "aces", "amce", "Écme", "\tacme"] * 3,
            10**15,
        )
    texts = {
        key: name.strip(" ").encode().lower().decode()
        for key, name in names.items()
        if (name or "").strip(" ")
    }
    edges, components = [pair[:2] for pair in brute_force_pairs(texts, 1)], {
        key: {key} for key in names
    }
    for left_id, right_id in edges:
        merged = components[left_id] | components[right_id]
        components |= dict.fromkeys(merged, merged)
    degrees = Counter(key for edge in edges for key in edge)
    expected = [
        (key, names[key], degrees[key], min(members), len(members))
        for key, members in components.items()
    ]
    actual_df = similar_customer_names(
        request.getfixturevalue(session), source_of(src_customer=list(names.items()))
    )
    assert_rows(actual_df, expected)
