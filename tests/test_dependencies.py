import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from orderlake.profiling import dependencies
from orderlake.profiling.dependencies import (
    find_approximate_dependencies,
    discover_dependencies,
)
from tests.support import assert_rows, make_df, settings


def brute_force(rows, columns, max_percent):
    for dependent, name in enumerate(columns):
        other_indices, minimal_determinants = [
            i for i in range(len(columns)) if i != dependent
        ], []
        for determinant in (
            determinant
            for size in range(len(columns))
            for determinant in combinations(other_indices, size)
        ):
            groups = defaultdict(Counter)
            for row in rows:
                groups[tuple(row[i] for i in determinant)][row[dependent]] += 1
            violation_count = sum(
                group.total() - max(group.values()) for group in groups.values()
            )
            if 100 * violation_count <= max_percent * len(rows) and not any(
                known <= set(determinant) for known in minimal_determinants
            ):
                minimal_determinants.append(set(determinant))
                yield ",".join(columns[i] for i in determinant), name, len(
                    groups
                ), violation_count, len(rows)


@pytest.mark.parametrize("max_percent", [0, 5])
def test_minimal_dependencies_and_violation_counts_match_brute_force(
    spark, max_percent
):
    rng = random.Random(0)

    def make_row(index):
        text = rng.choice([None, "", "a", "A", "a "])
        small_int = rng.choice([None, 0, 1, 2])
        derived = len(text or "") + (small_int or 0) if rng.random() < 0.97 else 9
        return (
            text,
            small_int,
            derived,
            rng.randrange(150),
            rng.randrange(12),
            "rare" if index % 20 == 0 else None,
        )

    rows = list(map(make_row, range(300)))
    rows += rows[:100]
    columns = ["a.b", "rows", "set", "row", "value_1", "mostly_null"]
    df = make_df(spark, "a string, b int, c int, d long, e int, f string", rows).toDF(
        *columns
    )
    assert_rows(
        find_approximate_dependencies(df, columns, max_percent),
        brute_force(rows, columns, max_percent),
    )


def test_constant_columns_do_not_form_a_determinant(spark):
    rows = [(1, 1, i % 5, i % 7) for i in range(70)]
    df = make_df(spark, "a int, b int, c int, d int", rows)
    assert_rows(
        find_approximate_dependencies(df, df.columns), brute_force(rows, df.columns, 5)
    )


def test_discover_dependencies_accepts_custom_table_and_columns(spark, tiny):
    result = discover_dependencies(spark, tiny, 0, "src_nation:n_name,n_regionkey")
    assert_rows(result, [("src_nation", "n_name", "n_regionkey", 25, 0, 25)])


@pytest.mark.parametrize("tests_per_pass", [1, 256])
def test_rows_are_not_staged_per_column_set_and_skewed_counts_are_exact(
    spark, monkeypatch, tests_per_pass
):
    rng = random.Random(1)
    keys = [rng.randrange(300) if i % 3 else None for i in range(900)]
    rows = [
        (key, rng.randrange(40), rng.randrange(30), rng.randrange(3), (key or 0) % 7)
        for key in keys
    ]
    df = make_df(spark, "a int, b int, c int, d int, e int", rows)
    stage_spy = Mock(wraps=dependencies.stage)
    monkeypatch.setattr(dependencies, "stage", stage_spy)
    monkeypatch.setattr(dependencies, "_TESTS_PER_PASS", tests_per_pass)
    with settings(spark, {"spark.orderlake.rowsPerTask": "60"}):
        assert_rows(
            find_approximate_dependencies(df, df.columns, 30),
            brute_force(rows, df.columns, 30),
        )
    assert sum(call.args[0].count() for call in stage_spy.call_args_list) <= len(
        df.columns
    ) * len(rows)


def test_arrays_nan_and_signed_zero_follow_group_by_semantics(spark):
    rows = [
        ([1], 0.0),
        ([1], -0.0),
        ([2], float("nan")),
        (None, -float("nan")),
        ([], None),
    ]
    result = find_approximate_dependencies(
        make_df(spark, "a array<int>, b double", rows), ["a", "b"], 20
    )
    assert_rows(result, [("a", "b", 4, 0, 5), ("b", "a", 3, 1, 5)])
