import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, floor, when, xxhash64

from orderlake.operators.frames import explode_range
from orderlake.operators.incremental import (
    period_filters,
    prune_to_batch_keys,
    period_boundaries,
    time_span,
    unseen_rows,
)
from orderlake.operators.ordered import (
    Next,
    Previous,
    SumBefore,
    as_of_join,
    with_global_row_number,
    quantile_scores,
    scan_in_order,
    top_per_group,
    top_per_large_group,
)
from tests.support import assert_rows, make_df, physical_plan, settings


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_sliced_scan_matches_sequential_scan_per_key(spark, slice_length):
    rng = random.Random(slice_length)
    rows = [
        (rng.choice([None, 1, 1, 2]), time, rng.choice([None, None, time]))
        for time in range(-60, 60)
    ]
    expected = []
    for key, time, value in rows:
        before = [v for k, t, v in rows if k == key and t < time and v is not None]
        after = [v for k, t, v in rows if k == key and t > time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                before[-1] if before else None,
                after[0] if after else None,
                sum(before),
            )
        )
    df = make_df(spark, "key int, time int, value int", rows)
    value = col("value")
    slices = floor(col("time") / slice_length)
    assert_rows(
        scan_in_order(
            df,
            "key",
            ["time"],
            slices,
            a=Previous(value),
            b=Next(value),
            c=SumBefore(value),
        ),
        expected,
    )


@pytest.mark.parametrize(
    "session", ["spark", "spark_at_scale"], ids=["one window", "hot key in slices"]
)
def test_as_of_join_returns_latest_state_at_or_before_each_event(request, session):
    spark = request.getfixturevalue(session)

    def at_minute(minutes):
        return datetime(2024, 1, 1) + timedelta(minutes=minutes)

    states_df = make_df(
        spark,
        "key int, time timestamp_ntz, state string",
        [(1, at_minute(10), "a"), (1, at_minute(500), "b"), (2, at_minute(0), "c")],
    )
    expected = [
        (1, at_minute(9), None),
        (1, at_minute(10), "a"),
        (1, at_minute(499), "a"),
        (1, at_minute(499), "a"),
        (1, at_minute(9000), "b"),
        (None, at_minute(20), None),
    ]
    events_df = make_df(spark, "key int, time timestamp_ntz", expected)
    assert_rows(as_of_join(events_df, states_df, "key", "time", "state"), expected)


def test_quantile_scores_count_strictly_smaller_rows(spark):
    rng = random.Random(0)
    values = [rng.choice([0, 0, rng.randint(-(10**7), 10**7)]) for _ in range(101)]
    scored_df = quantile_scores(
        make_df(spark, "value long", [(value,) for value in values]),
        5,
        score=col("value"),
    )
    assert_rows(
        scored_df,
        [
            (value, 1 + 5 * sum(other < value for other in values) // 101)
            for value in values
        ],
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("group", col("id") % 2),
        "group",
        [desc("id")],
        2,
        "rank",
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_explode_range_generates_short_and_long_sequences_without_gaps(spark):
    exploded_df = explode_range(
        make_df(spark, "last long", [(1,), (10_000,), (25_001,)]), col("last"), "number"
    )
    summary_df = exploded_df.groupBy("last").agg(
        F.min("number"), F.max("number"), count_distinct("number"), F.count("*")
    )
    assert_rows(
        summary_df, [(last, 1, last, last, last) for last in (1, 10_000, 25_001)]
    )


@pytest.mark.parametrize("days", [[], [None], [5, 5], [None, 1, 2, 10, 11, 21, 31]])
def test_period_filters_match_every_row_exactly_once(spark, days):
    df = make_df(spark, "day date", [(day and date(2024, 3, day),) for day in days])
    batches = [
        df.filter(predicate).collect()
        for predicate in period_filters(
            "day", period_boundaries(time_span(df, "day"), 3)
        )
    ]
    assert_rows([row for batch in batches for row in batch], df)
    assert len(batches) == (3 if len(days) > 2 else 1)


def test_unseen_rows_drops_duplicates_and_existing_keys(spark):
    batch_df = make_df(spark, "note string, id long", [("a", 2), ("b", 7), ("b", 7)])
    assert_rows(unseen_rows(batch_df, spark.range(5), "id"), [("b", 7)])
    assert_rows(unseen_rows(batch_df.limit(0), spark.range(5), "id"), [])


@pytest.mark.parametrize(
    "broadcast_limit, kept", [("10m", range(1000)), ("1k", [3, 7]), ("-1", range(3, 8))]
)
def test_pruning_strategy_depends_on_broadcast_threshold(spark, broadcast_limit, kept):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pruned_df = prune_to_batch_keys(
            spark.range(1000),
            make_df(spark, "id long", [(3,), (7,), (7,), (None,)]),
            "id",
        )
        assert_rows(pruned_df, [(key,) for key in kept])


@pytest.mark.parametrize("count", [0, 5000])
def test_global_row_numbers_are_consecutive_across_range_partitions(spark, count):
    df = spark.range(count).select(xxhash64("id").alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(df, [desc("value")], "place")
    assert_rows(
        numbered_df,
        [(row.value, i) for i, row in enumerate(sorted(df.collect(), reverse=True), 1)],
    )


def test_top_per_large_group_merges_partial_results(spark):
    df = spark.range(9000).select(when(col("id") % 3 > 0, "hot").alias("key"), "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        top_rows = top_per_large_group(df, "key", ["id"], 1500, "rank").collect()
    ids = {
        "hot": [row_id for row_id in range(9000) if row_id % 3],
        None: range(0, 9000, 3),
    }
    assert_rows(
        top_rows,
        [
            (key, row_id, rank)
            for key in ids
            for rank, row_id in enumerate(ids[key][:1500], 1)
        ],
    )
