"""Test that estimates stay within their error bounds and that key discovery matches a brute-force search."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from orderlake.profiling import approximate, discovery
from orderlake.sources.catalog import DEFAULT_TABLE_NAMES
from tests.support import assert_rows, make_df, query


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.04, abs=2)


def test_key_cardinality(spark, folder):
    estimates = approximate.approx_key_cardinality(spark, folder).collect()
    assert len(estimates) == 5
    for subject, row_count, approx_keys in estimates:
        table, columns = subject.rstrip(")").split("(")
        [(exact_rows, exact_keys)] = query(
            folder, f"SELECT count(*), count(DISTINCT row({columns})) FROM {table}"
        )
        assert (row_count, approx_keys) == (exact_rows, approx_count(exact_keys))


def test_key_cardinality_ignores_duplicates_and_order_but_not_null_position(spark):
    keys_df = spark.range(100_000).select(
        col("id").alias("a"), lit(None).cast("long").alias("b")
    )
    df = keys_df.union(keys_df.select("b", "a"))
    baseline_estimate, duplicated_estimate = (
        approximate.key_cardinality(input_df, {"both": ["a", "b"]}).first().approx_keys
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert baseline_estimate == duplicated_estimate == approx_count(200_000)


def test_heavy_keys(spark, folder):
    expected = []
    for role, key in approximate.JOIN_KEYS:
        table = DEFAULT_TABLE_NAMES[role]
        counts = query(
            folder,
            f"SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL",
        )
        non_null_count = sum(n for _, n in counts)
        expected += [
            (f"{table}.{key}", value, n, non_null_count)
            for value, n in counts
            if n * 100 >= non_null_count
        ]
    assert_rows(approximate.approx_heavy_keys(spark, folder), expected)


def test_heavy_key_at_threshold_is_found_in_one_partition_among_nulls(spark):
    key = when(col("id") < 1000, -1).when(col("id") < 100_000, col("id"))
    df = spark.range(1_000_000, numPartitions=40).select(key.alias("key"))
    assert_rows(approximate.heavy_keys(df, "key"), [(-1, 1000, 100_000)])


def test_order_value_quantiles(spark, folder):
    groups = query(
        folder,
        """SELECT r_name, c_mktsegment, list(o_totalprice ORDER BY o_totalprice)
           FROM src_orders LEFT JOIN src_customer ON c_custkey = o_custkey
           LEFT JOIN src_nation ON n_nationkey = c_nationkey LEFT JOIN src_region ON r_regionkey = n_regionkey
           WHERE o_totalprice IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in approximate.approx_order_value_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for region, segment, prices in groups:
        row, tolerance = estimates[region, segment], len(prices) / 1000 + 1
        assert row.order_count == len(prices)
        for name, quantile in approximate.QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_active_customers(spark, folder):
    exact = query(
        folder,
        """WITH dated AS (SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS start FROM src_orders
                          WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)
           SELECT start, count(*), count(DISTINCT o_custkey),
                  (SELECT count(DISTINCT o_custkey) FROM dated
                   WHERE date_diff('month', start, this.start) BETWEEN 0 AND 11)
           FROM dated AS this GROUP BY start ORDER BY start""",
    )
    estimated = sorted(
        map(tuple, approximate.approx_active_customers(spark, folder).collect())
    )
    assert estimated == [
        (month, orders, approx_count(monthly), approx_count(yearly))
        for month, orders, monthly, yearly in exact
    ]


@pytest.mark.parametrize("percent", [95, 60])
def test_grain_discovery(spark, folder, percent):
    expected = []
    for role, candidates in discovery.KEY_COLUMN_CANDIDATES.items():
        table = DEFAULT_TABLE_NAMES[role]
        column_sets = [
            columns
            for size in range(1, len(candidates) + 1)
            for columns in combinations(candidates, size)
        ]
        count_exprs = ", ".join(
            f"count(DISTINCT row({', '.join(columns)}))" for columns in column_sets
        )
        [(row_count, *distinct_counts)] = query(
            folder, f"SELECT count(*), {count_exprs} FROM {table}"
        )
        approx_keys = {
            columns: n
            for columns, n in zip(column_sets, distinct_counts)
            if n * 100 >= row_count * percent
        }
        minimal_keys = [
            columns
            for columns in approx_keys
            if not any(set(other) < set(columns) for other in approx_keys)
        ]
        expected += [
            (table, ",".join(columns), approx_keys[columns], row_count)
            for columns in minimal_keys
        ]
    assert_rows(discovery.discover_grain(spark, folder, percent / 100), expected)


def test_column_qualifies_at_uniqueness_threshold_but_not_below(spark):
    df = make_df(
        spark, "enough int, short int", [(min(i, 94), min(i, 93)) for i in range(100)]
    )
    assert discovery.find_minimal_approximate_keys(df, df.columns, 0.95) == (
        {("enough",): 95},
        100,
    )


def test_key_is_discovered_despite_inaccurate_estimate(spark, monkeypatch):
    monkeypatch.setattr(discovery, "_SAFETY_MARGIN", -1000)
    df = make_df(
        spark, "a int, b int, c int", [(i % 10, i // 10, i % 2) for i in range(100)]
    )
    assert discovery.find_minimal_approximate_keys(df, df.columns, 0.95) == (
        {("a", "b"): 100},
        100,
    )
