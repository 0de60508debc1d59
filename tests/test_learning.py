"""Test that the models outperform simple baselines on held-out orders without data leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pytest

from orderlake.history.metrics import RUN_METRICS
from orderlake.learning import drift_alerts, outlook, recommendations, segments
from orderlake.plans.outreach import METRICS
from orderlake.sources.schemas import RUN_HISTORY
from tests.support import assert_rows, make_df, query

OUTCOMES_SQL = """
    SELECT o_custkey, DATE '2023-12-31' - max(o_orderdate) FILTER (o_orderdate <= '2023-12-31') AS recency,
           bool_or(o_orderdate BETWEEN '2024-01-01' AND '2024-06-30'),
           coalesce(sum(o_totalprice) FILTER (o_orderdate BETWEEN '2023-07-01' AND '2023-12-31'), 0),
           coalesce(sum(o_totalprice) FILTER (o_orderdate BETWEEN '2024-01-01' AND '2024-06-30'), 0)
    FROM src_orders WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING recency IS NOT NULL"""


@pytest.fixture(scope="module")
def without_future(source_of, sample):
    """Return the sample data without orders after the cutoff date."""
    orders = query(sample, "FROM src_orders WHERE o_orderdate <= '2023-12-31'")
    return source_of(src_orders=orders, src_lineitem=query(sample, "FROM src_lineitem"))


@pytest.fixture(scope="module")
def newcomer(source_of):
    """Return a source with a single order that is too recent to provide training data."""
    return source_of(
        src_orders=[(1, 1, "F", 5, date(2023, 12, 1))], src_lineitem=[(1, 1, 1, 1)]
    )


def area_under_curve(scores, labels):
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return (margins > 0).mean() + (margins == 0).mean() / 2


def bought_by_customer(source_dir, date_filter):
    purchases = defaultdict(set)
    sql = "SELECT o_custkey, l_partkey FROM src_orders JOIN src_lineitem ON l_orderkey = o_orderkey"
    sql += f" WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND o_orderdate {date_filter}"
    for customer, part in query(source_dir, sql):
        purchases[customer].add(part)
    return purchases


def test_segments_have_lower_inertia_than_order_value_quintiles(
    spark, sample, warehouse
):
    segments_df = segments.customer_segments(spark, sample, warehouse.root)
    customers = segments_df.toPandas().sort_values("avg_order_value")
    values = customers[METRICS].to_numpy(float)
    features = np.sign(values) * np.log1p(np.abs(values))
    features /= features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids[None]) ** 2).sum(axis=2)

    indices = np.arange(len(features))
    clusters = customers["segment"].to_numpy()
    quintiles = indices * 5 // len(features)
    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() > 0.95
    assert (
        squared_distances(clusters)[indices, clusters].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )
    assert_rows(
        segments.assign_segments(warehouse, segments_df.drop("segment")), segments_df
    )


def test_reorder_propensity_beats_recency_baseline_and_is_calibrated_without_leakage(
    spark, sample, without_future
):
    scored = (
        outlook.reorder_propensity(spark, sample).orderBy("customer_key").toPandas()
    )
    probability = scored["probability"].to_numpy()
    reordered = scored["reordered"].to_numpy()
    assert area_under_curve(probability, reordered) > area_under_curve(
        -scored["recency_days"].to_numpy(), reordered
    )
    assert probability.mean() == pytest.approx(reordered.mean(), abs=0.06)
    pre_cutoff = (
        outlook.reorder_propensity(spark, without_future)
        .orderBy("customer_key")
        .toPandas()
    )
    assert pre_cutoff["probability"].to_numpy() == pytest.approx(probability, abs=1e-9)


def test_spend_forecast_beats_mean_baseline_without_leakage(
    spark, sample, without_future
):
    scored = (
        outlook.customer_spend_forecast(spark, sample)
        .orderBy("customer_key")
        .toPandas()
        .astype(float)
    )
    without_top_spender = scored[scored["past_spend"] < scored["past_spend"].max()]
    for subset in (scored, without_top_spender):
        errors = [
            ((subset["actual_spend"] - prediction) ** 2).mean()
            for prediction in (subset["predicted_spend"], subset["past_spend"].mean())
        ]
        assert errors[0] < errors[1]
    pre_cutoff = (
        outlook.customer_spend_forecast(spark, without_future)
        .orderBy("customer_key")
        .toPandas()
    )
    assert pre_cutoff["predicted_spend"].to_numpy() == pytest.approx(
        scored["predicted_spend"].to_numpy(), abs=1e-6
    )


def test_forecast_matches_past_spend_for_large_stable_account(spark, sample, source_of):
    order_dates = [date(2023, 12, 31) - timedelta(i // 40) for i in range(40_000)]
    orders = [
        (-i, -1, "F", 100, order_date) for i, order_date in enumerate(order_dates)
    ]
    forecast_df = outlook.customer_spend_forecast(
        spark, source_of(src_orders=query(sample, "FROM src_orders") + orders)
    )
    account = forecast_df.where("customer_key = -1").first()
    assert account.predicted_spend == pytest.approx(float(account.past_spend), rel=0.03)


@pytest.mark.parametrize("tables", ["awkward", "newcomer", "empty"])
def test_all_customers_are_scored_with_little_or_no_training_data(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    outcomes = query(source_dir, OUTCOMES_SQL)
    reorders = outlook.reorder_propensity(spark, source_dir).collect()
    forecasts = outlook.customer_spend_forecast(spark, source_dir).collect()
    assert_rows([row[:3] for row in reorders], [row[:3] for row in outcomes])
    assert_rows(
        [row[:3] for row in forecasts], [(row[0], *row[3:]) for row in outcomes]
    )
    assert all(0 <= row.probability <= 1 for row in reorders)
    assert all(math.isfinite(row.predicted_spend) for row in forecasts)
    assert {
        row.segment for row in segments.customer_segments(spark, source_dir).collect()
    } <= set(range(5))


@pytest.mark.parametrize(
    "tables, session",
    [
        ("tiny", "spark"),
        ("awkward", "spark_at_scale"),
        ("newcomer", "spark"),
        ("empty", "spark"),
    ],
)
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    request, tables, session
):
    source_dir = request.getfixturevalue(tables)
    purchases = bought_by_customer(source_dir, "<= '2023-12-31'")
    sold_parts = set().union(*purchases.values())
    ranks = defaultdict(dict)
    result_df = recommendations.product_recommendations(
        request.getfixturevalue(session), source_dir
    )
    for customer, rank, part in result_df.collect():
        ranks[customer][part] = rank
    assert ranks.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        assert ranks[customer].keys() <= sold_parts - purchased
        assert sorted(ranks[customer].values()) == list(
            range(1, min(10, len(sold_parts - purchased)) + 1)
        )


def test_recommendation_hit_rate_beats_popularity_baseline_without_leakage(
    spark, sample, without_future
):
    purchases = bought_by_customer(sample, "<= '2023-12-31'")
    holdout = bought_by_customer(sample, "BETWEEN '2024-01-01' AND '2024-06-30'")
    buyer_counts = Counter(part for parts in purchases.values() for part in parts)
    best_sellers = sorted(buyer_counts, key=lambda part: (-buyer_counts[part], part))
    baseline = {
        customer: [part for part in best_sellers if part not in purchased][:10]
        for customer, purchased in purchases.items()
    }
    baseline_hits = sum(
        not holdout[customer].isdisjoint(parts) for customer, parts in baseline.items()
    )
    recommended = recommendations.product_recommendations(spark, sample).collect()
    assert (
        len(
            {customer for customer, _, part in recommended if part in holdout[customer]}
        )
        > 1.3 * baseline_hits
    )
    assert_rows(
        recommendations.product_recommendations(spark, without_future), recommended
    )


def test_drift_alerts_detect_small_anomalies_and_tolerate_trend_and_seasonality(
    spark, source_of, warehouse
):
    rng = random.Random(0)

    # Synthetic runs with 10% annual growth, 8% seasonality and 0.2% noise.
    def make_run(day, anomaly_factor=1.0):
        level = 1.1 ** (day / 365.25) * (
            1 + 0.08 * math.sin(2 * math.pi * day / 365.25)
        )
        values = [
            1500 * level * rng.gauss(1, 0.002),
            800_000 * level * rng.gauss(1, 0.002) * anomaly_factor,
        ]
        return f"{datetime(2020, 1, 1) + timedelta(day):%Y-%m-%d-%H-%M}", json.dumps(
            dict(zip(RUN_METRICS, values))
        )

    anomalies = {30: 1.02, 300: 0.97, 303: 0.0, 600: -1.0, 900: 50.0}
    source = source_of(
        run_metadata=[
            make_run(day, anomalies.get(day, 1.0)) for day in range(0, 1200, 3)
        ]
    )
    alerts_df = drift_alerts.learned_drift_alerts(spark, source, warehouse.root).where(
        "is_alert"
    )
    assert_rows(
        alerts_df.select("run_id", "metric"),
        [(make_run(day)[0], RUN_METRICS[1]) for day in anomalies],
    )

    future_df = drift_alerts.build_observations(
        make_df(
            spark, RUN_HISTORY, [make_run(1300), make_run(1400), make_run(1500, 1.03)]
        )
    )
    assert_rows(
        drift_alerts.score_runs(warehouse, future_df)
        .where("is_alert")
        .select("run_id"),
        [make_run(1500)[:1]],
    )


@pytest.mark.parametrize("days", [0, 1, 30])
def test_short_or_constant_history_raises_no_alerts(spark, source_of, days):
    history = [
        (f"2024-01-{day + 1:02}-00-00", json.dumps(dict(zip(RUN_METRICS, [0, 7]))))
        for day in range(days)
    ]
    scored_df = drift_alerts.learned_drift_alerts(
        spark, source_of(run_metadata=history)
    )
    assert [row.is_alert for row in scored_df.collect()] == [False] * 2 * days


@pytest.mark.parametrize(
    "runs, minutes_apart", [(11, 1440), (12, 1440), (30, 20_000), (60, 1)]
)
def test_spike_and_missing_metrics_are_flagged_regardless_of_history_length(
    spark, source_of, runs, minutes_apart
):
    rng = random.Random(runs)
    ids = [
        f"{datetime(2020, 1, 1) + timedelta(minutes=minutes_apart * i):%Y-%m-%d-%H-%M}"
        for i in range(runs + 3)
    ]
    # Synthetic runs with 3% growth per run and one 20% spike, followed by three runs without metrics.
    levels = [
        1000 * 1.03**i * rng.gauss(1, 0.002) * (1.2 if i == 6 else 1)
        for i in range(runs)
    ]
    payloads = [
        *(json.dumps(dict.fromkeys(RUN_METRICS, level)) for level in levels),
        None,
        "{}",
        '{"cut off',
    ]
    scored = drift_alerts.learned_drift_alerts(
        spark, source_of(run_metadata=list(zip(ids, payloads)))
    ).collect()
    assert len(scored) == 2 * len(ids)
    assert sorted(row.run_id for row in scored if row.is_alert) == sorted(
        2 * [ids[6], *ids[runs:]]
    )


def test_recommendations_are_ranked_by_total_affinity(
    spark, tiny, warehouse, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE_SIZE", 1)
    recommend_spy = Mock(wraps=recommendations.recommend)
    monkeypatch.setattr(recommendations, "recommend", recommend_spy)
    recommended = recommendations.product_recommendations(
        spark, tiny, warehouse.root
    ).collect()
    rankings_df, _, members_df, _ = recommend_spy.call_args.args
    scores = defaultdict(Counter)
    ranked = rankings_df.collect()
    for member in members_df.collect():
        scores[member.customer_key].update(
            {row.partkey: row.affinity for row in ranked if row.circle == member.circle}
        )
    for customer, purchased in bought_by_customer(tiny, "<= '2023-12-31'").items():
        top_scores = [
            score
            for part, score in scores[customer].most_common()
            if part not in purchased
        ][:10]
        assert [
            scores[customer][part]
            for key, _, part in sorted(recommended)
            if key == customer
        ] == top_scores


def test_customer_snapshots_start_at_first_period_and_include_inactive_periods(spark):
    orders = [
        (1, date(2021, 3, 15), 10),
        (1, date(2021, 3, 16), 20),
        (1, date(2022, 9, 15), 40),
    ]
    orders_df = make_df(
        spark, "customer_key long, orderdate date, totalprice decimal(15,2)", orders
    )
    snapshots_df = outlook.build_customer_snapshots(
        orders_df, date(2022, 3, 15)
    ).orderBy("periods_back")
    actual_df = snapshots_df.select(
        "recency_days", "lifetime_orders", "earlier_spend", "past_spend", "actual_spend"
    )
    assert actual_df.collect() == [
        (364, 2, 20, 0, 40),
        (183, 2, 10, 20, 0),
        (0, 1, 0, 10, 20),
    ]
