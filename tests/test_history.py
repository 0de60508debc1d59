import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from orderlake.history import recording, store
from orderlake.history.metrics import RUN_METRICS, run_metrics
from orderlake.history.monitoring import compare_runs, run_sla_breaches
from orderlake.history.replay import replay_drift_checks
from orderlake.sources.schemas import RUN_HISTORY
from tests.support import assert_rows, make_df


def metrics(spark, items_metric, value_metric):
    return make_df(
        spark, "{} double, {} long".format(*RUN_METRICS), [(items_metric, value_metric)]
    )


def test_history_starts_empty_and_creation_is_idempotent(spark, warehouse):
    assert store.read_history(warehouse.snapshot()).count() == 0
    store.create_history(warehouse)
    assert warehouse.read(store.HISTORY_TABLE).schema == RUN_HISTORY
    recording.append_run(warehouse, metrics(spark, 1.5, 2), datetime(2024, 1, 1))
    store.create_history(warehouse)
    assert json.loads(warehouse.read(store.HISTORY_TABLE).first().metadata) == dict(
        zip(RUN_METRICS, [1.5, 2])
    )


def test_duplicate_run_id_is_rejected_and_latest_run_has_max_id(spark, warehouse):
    recording.append_run(
        warehouse, metrics(spark, 1.0, 1), datetime(2024, 5, 1, 8, 0, 59)
    )
    recording.append_run(warehouse, metrics(spark, 2.0, 2), datetime(2024, 4, 1))
    with pytest.raises(store.RunRefused):
        recording.append_run(
            warehouse, metrics(spark, 0.0, 0), datetime(2024, 5, 1, 8, 0, 1)
        )
    assert_rows(
        recording.read_recorded_runs(warehouse),
        [("2024-05-01-08-00", 1.0, 1.0), ("2024-04-01-00-00", 2.0, 2.0)],
    )
    assert (
        store.get_latest_run(warehouse.read(store.HISTORY_TABLE)).first().run_id
        == "2024-05-01-08-00"
    )


def test_recording_appends_one_run_and_preserves_source_history(
    spark, awkward, warehouse
):
    recorded_df = recording.record_run_metrics(
        spark, awkward, warehouse.root, datetime(2030, 1, 1)
    )
    assert_rows(
        recorded_df.filter("run_id = '2030-01-01-00-00'").drop("run_id"),
        run_metrics(spark, awkward),
    )
    previous_runs_df = warehouse.read(store.HISTORY_TABLE).filter(
        "run_id != '2030-01-01-00-00'"
    )
    assert_rows(previous_runs_df, store.read_source_history(spark, awkward))


def test_rerun_with_drift_is_not_recorded(spark, source_of, warehouse):
    source = source_of(
        src_orders=[(key, key, "F", Decimal("1.90")) for key in range(10)]
    )
    assert_rows(
        recording.outreach_drift_loop(spark, source, warehouse.root),
        [("2024-09-15-10-00", 0.0, 19.0)],
    )
    with pytest.raises(store.RunRefused):
        recording.outreach_drift_loop(spark, source, warehouse.root)


def test_repeated_backfill_adds_only_missing_months(spark, tiny, warehouse):
    recording.run_history_backfill(
        spark, tiny, warehouse.root, date(2020, 1, 15), date(2020, 2, 1)
    )
    runs_df = recording.run_history_backfill(
        spark, tiny, warehouse.root, date(2019, 12, 1), date(2020, 3, 1)
    )
    assert runs_df.count() == 4
    assert_rows(
        recording.read_recorded_runs(warehouse),
        [(run.run_id, run[2], float(run[3])) for run in runs_df.collect()],
    )


def test_sla_monitoring_raises_when_history_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_sla_breaches(spark, str(tmp_path))


def test_compare_runs_returns_no_rows_for_unknown_run(spark, tiny):
    assert compare_runs(spark, tiny, "1999-01-01-00-00").count() == 0


@pytest.mark.parametrize(
    "course", ["wandering", "level shift", "two interleaved levels"]
)
def test_parallel_replay_matches_sequential_replay(spark, course):
    rng = random.Random(course)
    values, level = [], 1000.0
    for step in range(400):
        level *= rng.uniform(0.98, 1.02)
        shifted = 2000 if 50 < step < 330 else 1000
        interleaved = (1000 + step) * (1 + step % 3)
        values.append(
            int(
                {
                    "wandering": level,
                    "level shift": shifted,
                    "two interleaved levels": interleaved,
                }[course]
            )
        )
    expected, baseline = [], None
    for step, value in enumerate(values):
        accepted = baseline is None or abs(value - values[baseline]) * 200 < 3.01 * (
            value + values[baseline]
        )
        expected.append(
            (f"{step:03}", None if baseline is None else f"{baseline:03}", accepted)
        )
        baseline = step if accepted else baseline
    runs = [
        (f"{step:03}", json.dumps(dict(zip(RUN_METRICS, [0, value]))))
        for step, value in enumerate(values)
    ]
    assert_rows(
        replay_drift_checks(
            make_df(spark, RUN_HISTORY, rng.sample(runs, len(runs))), 3.01
        ),
        expected,
    )
