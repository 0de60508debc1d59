from datetime import datetime, timedelta
from pathlib import Path

import pytest

from orderlake.sources.schemas import LINE_EXPORT
from orderlake.sources.warehouse import Transaction
from orderlake.streaming import silences
from tests.support import SimulatedCrash, assert_rows, make_df, crash_after_call

FEED = "line_export"


def at(hours, microseconds=0):
    return datetime(2023, 12, 31, 18) + timedelta(
        hours=hours, microseconds=microseconds
    )


@pytest.fixture
def watch(spark, warehouse, tmp_path):
    """Return a function that ingests one file with the given arrival times and returns the active periods."""

    def ingest_batch(*arrival_times):
        batch_df = make_df(
            spark, LINE_EXPORT, [(1, "lines.txt", time) for time in arrival_times]
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing/{FEED}")
        silences.update_spells(warehouse, f"{tmp_path}/landing", 12, FEED)
        return silences.read_active_periods(warehouse.snapshot()).drop("feed")

    return ingest_batch


def test_active_period_spans_batches_and_restart_then_is_evicted_from_state(
    spark, warehouse, watch, monkeypatch
):
    assert_rows(watch(at(0), at(12)), [(at(0), at(12), 2, None)])
    crash_after_call(monkeypatch, Transaction, "replace", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        watch(at(12), at(24), at(36, 1), at(1000))
    monkeypatch.undo()
    expected = [
        (at(0), at(24), 4, 43_200),
        (at(36, 1), at(36, 1), 1, 964 * 3600 - 1),
        (at(1000), at(1012), 2, None),
    ]
    assert_rows(watch(at(1012)), expected)
    (checkpoint,) = Path(warehouse.root).glob("streams/*/checkpoint")
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 1


def test_late_row_behind_watermark_is_not_dropped(watch):
    watch(at(100), at(120), at(1000))
    watch(at(1001))
    assert_rows(
        watch(at(110)),
        [(at(100), at(120), 3, 880 * 3600), (at(1000), at(1001), 2, None)],
    )
    with pytest.raises(ValueError, match="no landed_at"):
        watch(None)


def test_report_flags_feeds_inactive_as_of_given_time(spark, warehouse, watch):
    watch(at(10), at(20), at(50))
    for time, hours, passed in [
        (at(15), 0.0, True),
        (at(32), 12.0, True),
        (at(49), 29.0, False),
        (at(9), None, False),
    ]:
        report_df = silences.check_feed_silence(spark, warehouse.root, time).select(
            "subject", "observed", "passed"
        )
        assert_rows(
            report_df,
            [
                (FEED, hours, passed),
                ("order_feed", None, False),
                ("customer_feed", None, False),
            ],
        )
