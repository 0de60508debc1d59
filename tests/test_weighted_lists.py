import random
from unittest.mock import Mock

import pytest

from orderlake.learning import recommendations
from orderlake.operators import weighted_lists
from tests.support import assert_rows, make_df, settings


@pytest.mark.parametrize("task_rows", ["25", "250000"])
def test_best_candidates_match_brute_force_regardless_of_chunking_and_replication(
    spark, task_rows
):
    rng = random.Random(0)
    weights = {
        name: {
            item: rng.choice([None, *range(9)])
            for item in rng.sample(range(-50, 50), length)
        }
        for name, length in {
            "long": 90,
            "a": 30,
            "b": 5,
            "c": 1,
            "unasked": 9,
            "unknown": 0,
        }.items()
    }
    other_lists = ["a", "b", "c", "unknown"]
    requests = [
        (key, rng.sample(range(-60, 60), key), ["long", *rng.sample(other_lists, 2)])
        for key in range(40)
    ]
    chunks = [
        (name, list(entries.items())[i : i + 8])
        for name, entries in weights.items()
        for i in range(0, len(entries), 8)
    ]
    expected = []
    for key, items, names in requests:
        weights_by_item = {
            item: [weights[name][item] for name in names if item in weights[name]]
            for item in items
        }
        ranked = sorted(
            (-sum(values), item)
            for item, values in weights_by_item.items()
            if values and None not in values
        )
        expected += [(key, item, -negated_score) for negated_score, item in ranked[:3]]
    requests_df = make_df(
        spark, "key long, items array<long>, lists array<string>", requests
    )
    lists_df = make_df(
        spark, "list string, entries array<struct<item: long, weight: long>>", chunks
    )
    with settings(spark, {"spark.orderlake.rowsPerTask": task_rows}):
        assert_rows(
            weighted_lists.best_candidates(requests_df, lists_df, "key", 3), expected
        )


def test_recommendations_avoid_exploding_candidates_and_are_independent_of_partitioning(
    spark, tiny, monkeypatch
):
    stage_spy = Mock(wraps=recommendations.stage)
    for module in (recommendations, weighted_lists):
        monkeypatch.setattr(module, "stage", stage_spy)
    offers = recommendations.product_recommendations(spark, tiny, offers=30).collect()
    assert max(call.args[0].count() for call in stage_spy.call_args_list) <= len(offers)
    monkeypatch.setattr(recommendations, "_PAGES_PER_ROW", 1)
    with settings(spark, {"spark.orderlake.rowsPerTask": "100"}):
        assert_rows(
            recommendations.product_recommendations(spark, tiny, offers=30), offers
        )
