import random
from datetime import datetime, timezone
from fractions import Fraction
from itertools import permutations

import pytest

from orderlake.profiling import inclusion
from orderlake.profiling.inclusion import (
    discover_foreign_keys,
    find_inclusion_dependencies,
)
from tests.support import assert_rows, make_df, physical_plan


def test_dirty_foreign_keys_rank_first_with_one_scan_per_table(
    spark, sample, monkeypatch
):
    plans, original_stage = [], inclusion.stage
    monkeypatch.setattr(
        inclusion,
        "stage",
        lambda df: plans.append(physical_plan(df)) or original_stage(df),
    )
    best_df = (
        discover_foreign_keys(spark, sample)
        .filter("parent_rank = 1")
        .select("child_column", "parent_column")
    )
    assert dict(best_df.collect()).items() >= {
        ("o_custkey", "c_custkey"),
        ("l_orderkey", "o_orderkey"),
        ("l_partkey", "p_partkey"),
        ("l_suppkey", "s_suppkey"),
        ("ps_partkey", "p_partkey"),
        ("c_nationkey", "n_nationkey"),
    }
    (plan,) = plans
    assert plan.count("FileScan") == 8 and "Join" not in plan


@pytest.mark.parametrize("min_percent", [0, 62.5, 100])
def test_inclusion_dependencies_match_brute_force(spark, min_percent):
    rng = random.Random(0)

    def generate_values(size):
        unique = rng.sample(range(size + 2), size)
        return [
            None if rng.random() < 0.2 else value
            for value in rng.choice([unique, rng.choices(unique, k=size)])
        ]

    sizes = {"a": 4, "B": 4, "c": 8, "d": 16, "e": 0}
    columns = {
        (table, name): generate_values(size)
        for table, size in sizes.items()
        for name in ("x.y", "value", "Z")
    }
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in columns.items()
    }
    deps = []
    for child, parent in permutations(non_null, 2):
        keys = set(non_null[parent])
        matched = [value for value in non_null[child] if value in non_null[parent]]
        is_candidate_key = child[0] != parent[0] and len(keys) == len(non_null[parent])
        if (
            is_candidate_key
            and matched
            and 100 * len(matched) >= min_percent * len(non_null[child])
        ):
            deps.append(
                (
                    *child,
                    *parent,
                    len(non_null[child]),
                    len(matched),
                    len(set(matched)),
                    len(keys),
                )
            )
    deps.sort(key=lambda dep: (-Fraction(*dep[-2:]), dep[2:4]))
    expected = [
        (*dep, sum(other[:2] == dep[:2] for other in deps[: i + 1]))
        for i, dep in enumerate(deps)
    ]
    schema = "`x.y` long, value int, Z smallint"
    tables = {
        name: make_df(
            spark, schema, zip(*(columns[key] for key in columns if key[0] == name))
        )
        for name in sizes
    }
    assert expected
    assert_rows(find_inclusion_dependencies(tables, min_percent), expected)


def test_values_are_compared_exactly_and_only_within_same_type(spark_at_scale):
    # Both instants have the same local time in New York because of the DST transition.
    early, late = (
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    )
    schema = (
        "text string, real double, moment timestamp, list array<string>, number int"
    )
    long_str = "x" * 100
    parent = [
        ("", 0.0, early, ["a, b"], 1),
        (long_str, float("nan"), None, ["c"]),
        ("a",),
        ("2",),
    ]
    child = [
        ("", -0.0, late, ["a", "b"], 2),
        (long_str, float("nan"), early, ["c"]),
        (long_str + " ",),
        ("A",),
        ("1",),
    ]
    tables = {
        "parent": make_df(spark_at_scale, schema, parent),
        "child": make_df(spark_at_scale, schema, child * 2),
    }
    actual_df = find_inclusion_dependencies(tables, 0).select(
        "child_column", "parent_column", "matched_keys"
    )
    assert_rows(
        actual_df,
        [
            ("text", "text", 2),
            ("real", "real", 2),
            ("moment", "moment", 1),
            ("list", "list", 1),
        ],
    )
