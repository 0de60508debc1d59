from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from orderlake.jobs import handover
from orderlake.plans.model import Model
from orderlake.quality import checks, inputs, quarantine
from orderlake.quality.audit import (
    audit_mart,
    find_duplicate_mart_rows,
    validate_outreach,
)
from orderlake.quality.gate import CheckFailed, enforce, get_top_failures
from orderlake.sources.catalog import Source
from orderlake.sources.schemas import RUN_HISTORY
from tests.support import assert_rows, make_df

MART_SCHEMA = (
    "customer_key long, avg_order_value double, avg_num_items_per_order double"
)


def drift_results(spark, mart_rows, payload, **options):
    history_df = make_df(
        spark,
        RUN_HISTORY,
        [
            ("2024-01-02-00-00", payload),
            ("2024-01-01-00-00", '{"sum_avg_order_value": 1}'),
        ],
    )
    report_df = audit_mart(
        make_df(spark, MART_SCHEMA, mart_rows), history_df, key_checks=(), **options
    )
    return [
        (row.observed, row.passed) for row in report_df.orderBy("subject").collect()
    ]


@pytest.mark.parametrize(
    "payload, items, value",
    [
        (
            '{"sum_avg_num_items_per_order": 3, "sum_avg_order_value": "41.99"}',
            (0.0, True),
            (0.0, True),
        ),
        ('{"sum_avg_order_value": 39}', (None, True), (5.0, False)),
        (
            '{"sum_avg_num_items_per_order": 0, "sum_avg_order_value": -41}',
            (100.0, False),
            (None, False),
        ),
        ("{}", (None, True), (None, True)),
        ('{"rows": 5}', (None, True), (None, True)),
        # Synthetic example of a truncated JSON payload.
        ('{"sum_avg_order_value": 41', (None, False), (None, False)),
        (None, (None, False), (None, False)),
    ],
)
def test_drift_against_latest_run(spark, payload, items, value):
    assert drift_results(
        spark, [(1, 20.9, 1.0), (2, 21.9, 2.0), (3, None, None)], payload
    ) == [items, value]


def test_empty_mart_fails_drift_check_unless_threshold_is_raised_or_disabled(spark):
    payload = '{"sum_avg_order_value": 41}'
    assert drift_results(spark, [], payload)[1] == (100.0, False)
    assert drift_results(spark, [], payload, threshold=100.5)[1] == (100.0, True)
    assert drift_results(spark, [], payload, threshold=None)[1] == (100.0, True)


def test_enforce_reports_failures_in_priority_order(spark):
    mart_df = make_df(
        spark, MART_SCHEMA, [(None, 1.0, 1.0), (None, 1.0, 1.0), (1, 1.0, 1.0)]
    )
    report_df = audit_mart(
        mart_df, make_df(spark, RUN_HISTORY, [("a", '{"sum_avg_order_value": 90}')])
    )
    with pytest.raises(CheckFailed, match="unique") as exc_info:
        enforce(report_df.orderBy("check_name"))
    assert [failure.check_name for failure in exc_info.value.failures] == [
        "unique",
        "not_null",
        "drift",
    ]
    assert [failure.observed for failure in exc_info.value.failures[:2]] == [2, 2]


def test_missing_history_is_treated_as_empty(spark, tiny):
    report_df = validate_outreach(
        spark, Source(tiny, {"run_metadata": "absent"})
    ).filter("check_name = 'drift'")
    assert [(row.observed, row.passed) for row in enforce(report_df)] == [
        (None, True)
    ] * 2


@pytest.mark.parametrize(
    "age, passes",
    [
        (timedelta(hours=12), True),
        (timedelta(hours=12, microseconds=1), False),
        (None, False),
    ],
)
def test_freshness_threshold_boundary(spark_at_scale, age, passes):
    now = datetime(2024, 3, 10, 14, 30)
    df = make_df(spark_at_scale, "seen timestamp_ntz", [(age and now - age,)])
    assert checks.check_table_freshness(df, "seen", "t", now).first().passed is passes


@pytest.mark.parametrize(
    "check",
    [
        inputs.check_unique,
        inputs.check_not_null,
        handover.input_freshness_at_handover,
        inputs.check_foreign_keys,
    ],
)
def test_enforce_raises_for_each_failing_input_check(spark, awkward, check):
    with pytest.raises(CheckFailed):
        enforce(check(spark, awkward))


def test_order_total_tolerance_is_one_cent_per_line(spark):
    # Two lines of 0.0025 each total half a cent, so they round up only if summed before rounding.
    line = (Decimal("0.01"), Decimal("0.75"), None)
    lines_df = make_df(
        spark,
        "order_key long, extendedprice decimal(15,2), discount decimal(15,2), tax decimal(15,2)",
        [(1, *line), (1, *line), (2, *line), (2, *line)],
    )
    orders_df = make_df(
        spark,
        "order_key long, totalprice decimal(15,2)",
        [(1, Decimal("0.03")), (2, Decimal("0.04"))],
    )
    assert_rows(
        inputs.find_mismatched_totals(orders_df, lines_df),
        [(2, Decimal("0.04"), 2, Decimal("0.01"), Decimal("0.03"))],
    )


def test_every_order_is_either_clean_or_quarantined(spark, awkward, warehouse):
    for _ in range(2):
        quarantine.quarantine_orders(spark, awkward, warehouse.root)
    clean_df = warehouse.read(quarantine.CLEAN_TABLE)
    quarantined_df = warehouse.read(quarantine.QUARANTINE_TABLE)
    assert clean_df.count() and quarantined_df.count()
    assert_rows(
        clean_df.unionByName(quarantined_df.drop("reasons")),
        Model(spark, awkward).fct_orders,
    )


def test_only_customers_with_multiple_names_have_duplicate_mart_rows(spark, awkward):
    names = [
        (0, "Ada"),
        (0, "ada"),
        (0, None),
        (0, None),
        (1, "Bo"),
        (1, "Bo"),
        (777, "No"),
        (777, "Orders"),
    ]
    duplicates_df = find_duplicate_mart_rows(
        Model(spark, awkward).customer_metrics,
        make_df(spark, "customer_key long, name string", names),
    )
    assert_rows(duplicates_df.select("customer_key", "customer_name"), names[:3])
    assert duplicates_df.drop("customer_name").distinct().count() == 1


def test_long_report_is_truncated_to_highest_priority_failures(spark):
    rows = [("drift", str(i), False) for i in range(50)] + [
        ("unique", "b", False),
        ("unique", "a", True),
    ]
    report_df = make_df(
        spark, "check_name string, subject string, passed boolean", rows
    ).repartition(5)
    assert get_top_failures(report_df, 2).collect() == [
        ("unique", "b", False),
        ("drift", "0", False),
    ]
