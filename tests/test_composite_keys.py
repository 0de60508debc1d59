import random
from fractions import Fraction
from itertools import combinations, permutations, product

import pytest

from orderlake.profiling import composite_keys
from orderlake.profiling.composite_keys import (
    composite_references,
    discover_composite_foreign_keys,
)
from tests.support import assert_rows, make_df

COLUMN_NAMES = ["x.y", "value", "child", "rows"]
SCHEMA = "`x.y` long, value int, child smallint, rows long"


def brute_force(tables, min_percent, max_columns):
    def get_non_null_keys(table, indices):
        return [
            values
            for row in tables[table]
            if None not in (values := tuple(row[i] for i in indices))
        ]

    def is_unique(table, indices):
        return 0 < len(values := get_non_null_keys(table, indices)) == len(set(values))

    def count_matches(child, child_cols, parent, parent_cols):
        child_keys = get_non_null_keys(child, child_cols)
        parent_keys = set(get_non_null_keys(parent, parent_cols))
        matched = [key for key in child_keys if key in parent_keys]
        if matched and 100 * len(matched) >= min_percent * len(child_keys):
            return len(child_keys), len(matched), len(set(matched)), len(parent_keys)

    foreign_keys = []
    indices = range(len(COLUMN_NAMES))
    for (child, parent), size in product(
        permutations(tables, 2), range(2, max_columns + 1)
    ):
        for child_cols, parent_cols in product(
            permutations(indices, size), combinations(indices, size)
        ):
            subsets = [
                subset
                for subset_size in range(1, size)
                for subset in combinations(parent_cols, subset_size)
            ]
            is_minimal_key = is_unique(parent, parent_cols) and not any(
                is_unique(parent, subset) for subset in subsets
            )
            all_columns_match = all(
                count_matches(child, [i], parent, [j])
                for i, j in zip(child_cols, parent_cols)
            )
            if (
                is_minimal_key
                and all_columns_match
                and (counts := count_matches(child, child_cols, parent, parent_cols))
            ):
                child_names, parent_names = (
                    ",".join(COLUMN_NAMES[i] for i in cols)
                    for cols in (child_cols, parent_cols)
                )
                foreign_keys.append((child, child_names, parent, parent_names, *counts))
    foreign_keys.sort(key=lambda fk: (-Fraction(*fk[-2:]), fk[2:4]))
    return [
        (*fk, sum(other[:2] == fk[:2] for other in foreign_keys[: i + 1]))
        for i, fk in enumerate(foreign_keys)
    ]


@pytest.mark.parametrize("min_percent, probed_rows", [(50, 2), (87.5, 1000)])
def test_composite_foreign_keys_match_brute_force(
    spark, monkeypatch, min_percent, probed_rows
):
    monkeypatch.setattr(composite_keys, "_PROBED_ROWS", probed_rows)
    rng = random.Random(0)
    pairs = [
        (*key, rng.choice([None, 1, 2]), 7)
        for key in rng.sample(list(product(range(5), range(3, 9))), 20)
    ]
    triples = [
        (*key, i)
        for i, key in enumerate(rng.sample(list(product(range(3), repeat=3)), 22))
    ]

    def make_child_rows(parent_rows):
        rows = [
            row[::-1] for row in rng.choices(parent_rows, k=40) + parent_rows[:1] * 20
        ]
        return [
            tuple(
                rng.choice([None, 99]) if rng.random() < 0.03 else value
                for value in row
            )
            for row in rows
        ]

    rows_by_table = {
        "pairs": pairs,
        "triples": triples,
        "a": make_child_rows(pairs),
        "B": make_child_rows(triples),
        "empty": [],
    }
    expected = brute_force(rows_by_table, min_percent, 3)
    assert {fk[3] for fk in expected} >= {"x.y,value", "x.y,value,child"}
    tables = {
        name: make_df(spark, SCHEMA, table_rows)
        for name, table_rows in rows_by_table.items()
    }
    assert_rows(composite_references(tables, min_percent, max_columns=3), expected)


def test_columns_matching_only_individually_are_not_a_foreign_key(spark_at_scale):
    left, right = "x" * 40, "y" * 40
    parent_rows = [
        ("a", "bc"),
        ("a", "d"),
        ("ab", "d"),
        ("", "c"),
        (left, "c"),
        (left, right),
    ]
    rows_by_table = {
        "parent": parent_rows,
        "shifted": [("ab", "c"), ("", right)],
        "child": [("a", "bc"), (left, right), (None, "c")],
    }
    tables = {
        name: make_df(spark_at_scale, "one string, other string", table_rows)
        for name, table_rows in rows_by_table.items()
    }
    assert_rows(
        composite_references(tables, 1),
        [("child", "one,other", "parent", "one,other", 2, 2, 2, 6, 1)],
    )


def test_discovers_lineitem_to_partsupp_foreign_key(spark, sample):
    top_ranked_keys = [
        row[:4]
        for row in discover_composite_foreign_keys(spark, sample)
        .filter("parent_rank = 1")
        .collect()
    ]
    assert (
        "src_lineitem",
        "l_partkey,l_suppkey",
        "src_partsupp",
        "ps_partkey,ps_suppkey",
    ) in top_ranked_keys
