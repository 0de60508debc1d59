from datetime import datetime

import pytest

from orderlake.quality.quarantine import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    release_quarantined_orders,
)
from orderlake.sources.warehouse import Transaction
from tests.support import SimulatedCrash, assert_rows, crash_after_call


def test_corrected_orders_are_released_exactly_once_across_retries(
    spark, source_of, warehouse, monkeypatch
):
    times = [datetime(2024, 7, 1)] * 2
    tables = {
        "src_customer": [(1,)],
        "src_orders": [(1, 1, "F", 5), (2, 1, "O"), (3, 9, "O"), (4, None, "O", 5)],
        "src_lineitem": [(1,), (2,), (3,)],
        "order_feed": [
            (1, "U", *times, 2, 1, "F", 6),
            (2, "U", *times, 3, 9, "P", 7),
            (3, "D", *times, 4),
        ],
    }
    release_quarantined_orders(spark, source_of(**tables), warehouse.root)
    assert_rows(
        warehouse.read(QUARANTINE_TABLE).select("order_key", "reasons"),
        [(3, "unknown_customer")],
    )

    updated_source = source_of(**tables, customer_feed=[(1, "I", *times, 9)])
    crash_after_call(monkeypatch, Transaction, "append", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        release_quarantined_orders(spark, updated_source, warehouse.root)
    monkeypatch.undo()
    release_quarantined_orders(spark, updated_source, warehouse.root)
    committed_entries = warehouse.snapshot().entries
    assert_rows(
        release_quarantined_orders(spark, updated_source, warehouse.root),
        [
            (2, "released", 1, 6, "null_price", None),
            (3, "released", 9, 7, "unknown_customer,null_price", None),
            (4, "deleted", None, None, "null_customer,no_lines", None),
        ],
    )
    assert (
        warehouse.snapshot().entries == committed_entries
        and warehouse.read(QUARANTINE_TABLE).isEmpty()
    )
    assert_rows(
        warehouse.read(CLEAN_TABLE).select("order_key", "orderstatus"),
        [(1, "F"), (2, "F"), (3, "P")],
    )
