from datetime import datetime
from unittest.mock import create_autospec

import pytest

from orderlake.changes import ledger
from orderlake.changes.feeds import apply_in_batches
from orderlake.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, make_df

HISTORY = [
    (feed_id, datetime(2024, 3, 10, feed_id // 10, feed_id % 10))
    for feed_id in range(40)
]


@pytest.fixture(params=["spark", "spark_at_scale"])
def take(request, tmp_path):
    """Provide a function that runs a job over ``(feed_id, landed_at)`` rows and returns the processed IDs."""
    warehouse = Warehouse(request.getfixturevalue(request.param), str(tmp_path))

    def run_job(feed, batches=1, crash_on_id=None):
        processed_ids = []

        def apply_batch(transaction, batch_df):
            processed_ids.extend(row.feed_id for row in batch_df.collect())
            if crash_on_id in processed_ids:
                raise SimulatedCrash

        changes_df = make_df(
            warehouse.spark, "feed_id long, landed_at timestamp_ntz", feed
        )
        apply_in_batches(warehouse, "job", [changes_df], apply_batch, batches)
        return sorted(processed_ids)

    return run_job


def test_ledger_compares_ids_only_for_changed_hours(take, monkeypatch):
    unseen_rows_spy = create_autospec(
        ledger.unseen_rows, side_effect=ledger.unseen_rows
    )
    monkeypatch.setattr(ledger, "unseen_rows", unseen_rows_spy)
    assert take(HISTORY, batches=2) == list(range(40))
    assert take(HISTORY[10:]) == [] and not unseen_rows_spy.called

    modified_feed = [
        (70 if feed_id == 25 else feed_id, landed_at) for feed_id, landed_at in HISTORY
    ]
    assert take([*modified_feed, (50, datetime(2024, 3, 11)), (60, None)]) == [
        50,
        60,
        70,
    ]
    compared_ids = sorted(
        row.feed_id for row in unseen_rows_spy.call_args.args[0].collect()
    )
    assert compared_ids == [*range(20, 25), *range(26, 30), 50, 60, 70]


def test_interrupted_run_does_not_mark_hours_complete(take):
    with pytest.raises(SimulatedCrash):
        take(HISTORY, batches=2, crash_on_id=39)
    assert take(HISTORY) == list(range(20, 40))
    assert take(HISTORY + HISTORY[:1]) == []
