from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from orderlake.operators.duplicates import duplicate_rows, flag_duplicates
from orderlake.operators.joins import skew_join, hot_key_salt_counts, lookup
from tests.support import assert_rows, make_df, settings


def make_skewed_df(spark, num_rows=3000, partitions=16):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(num_rows, numPartitions=partitions).select(
        key.alias("key"), "id"
    )


def test_lookup_preserves_column_order_and_suffixes_only_conflicting_names(spark):
    left_df = make_df(
        spark, "name string, key int", [("one", 1), ("two", 2), ("none", None)]
    )
    right_df = make_df(
        spark,
        "key int, NAME string, size int",
        [(1, "first", 5), (1, "again", 6), (None, "null", 7)],
    )
    joined_df = lookup(left_df, right_df, "key")
    assert joined_df.columns == ["name", "key", "NAME_right", "size"]
    assert_rows(
        joined_df,
        [
            ("one", 1, "first", 5),
            ("one", 1, "again", 6),
            ("two", 2, None, None),
            ("none", None, None, None),
        ],
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_nested_loop_join(spark_at_scale, how, nulls_match):
    left_df = make_skewed_df(spark_at_scale, 300).drop("id")
    right_rows = [
        (0, "hot"),
        (0, "hot again"),
        (2, "cold"),
        (None, "null"),
        (-1, "unused"),
    ]
    expected = []
    for (key,) in left_df.collect():
        matches = [
            (key, label)
            for right_key, label in right_rows
            if right_key == key and (nulls_match or key is not None)
        ]
        expected += {
            "inner": matches,
            "left": matches or [(key, None)],
            "semi": [(key,)] if matches else [],
            "anti": [] if matches else [(key,)],
        }[how]
    # The right join key has a narrower type than the left, so it hashes differently unless it is cast.
    right_df = make_df(spark_at_scale, "key int, label string", right_rows)
    assert_rows(skew_join(left_df, right_df, "key", how, nulls_match), expected)


def test_only_hot_keys_are_salted(spark):
    # The hot keys hold 1/6 and 1/3 of eight partitions' rows, with one salt per 1/16 of a partition.
    assert sorted(hot_key_salt_counts(make_skewed_df(spark), "key").values()) == [
        22,
        43,
    ]
    assert hot_key_salt_counts(spark.range(3000), "id") == {}
    assert hot_key_salt_counts(spark.range(0), "id") == {}


@pytest.mark.parametrize(
    "rows_differ", [False, True], ids=["identical rows", "a single input partition"]
)
def test_skew_join_spreads_hot_keys_across_partitions(spark_at_scale, rows_differ):
    left_df = (
        make_skewed_df(spark_at_scale, partitions=1)
        if rows_differ
        else make_skewed_df(spark_at_scale).drop("id")
    )
    right_df = spark_at_scale.range(3000).select(
        col("id").alias("key"), lit("x").alias("label")
    )
    with settings(
        spark_at_scale,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = skew_join(left_df, right_df, "key")
        partition_sizes = Counter(
            joined_df.select(spark_partition_id()).collect()
        ).values()
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 500


def test_skew_join_partitioning_is_deterministic_across_retries(spark_at_scale):
    """Nondeterministic partitioning could drop or duplicate rows when a lost executor's output is recomputed."""
    left_df = make_skewed_df(spark_at_scale).repartition(5, "id")
    with settings(spark_at_scale, {"spark.sql.adaptive.enabled": "false"}):
        attempts = [
            skew_join(df, spark_at_scale.range(9).toDF("key"), "key").select(
                "id", spark_partition_id()
            )
            for df in (
                left_df.sortWithinPartitions("id"),
                left_df.sortWithinPartitions(desc("id")),
            )
        ]
        assert_rows(*attempts)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_all_rows_with_duplicate_keys_are_flagged(request, session):
    df = make_df(
        request.getfixturevalue(session),
        "key int, row int",
        zip([1, 1, 2, None, None], range(5)),
    )
    assert_rows(
        flag_duplicates(df, "key").drop("key"),
        [(0, True), (1, True), (2, False), (3, True), (4, True)],
    )
    assert_rows(duplicate_rows(df, "key"), [(1, 0), (1, 1), (None, 3), (None, 4)])
