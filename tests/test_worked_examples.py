"""Tests for reports on a small synthetic order dataset, with hand-calculated expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderlake.changes import mart, timeline
from orderlake.history import monitoring
from orderlake.history.metrics import ITEMS_METRIC, VALUE_METRIC
from orderlake.jobs import outreach
from orderlake.marts import backlog, loyalty, orders, products, rollups
from orderlake.profiling import exact
from orderlake.quality import inputs, reconcile
from tests.support import assert_rows

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
NEW_YEARS_EVE = date(2023, 12, 31)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def at(hour):
    return datetime(2024, 7, 1, hour)


def customer_row(key, name, nation_key=None, segment=None, balance=None):
    return key, name, None, nation_key, None, balance, segment


def lineitem_row(
    order_key,
    line_number,
    part_key,
    supplier_key,
    price=None,
    discount=None,
    return_flag=None,
    dates=(),
):
    return (
        order_key,
        part_key,
        supplier_key,
        line_number,
        2,
        price,
        discount,
        None,
        return_flag,
        None,
        *dates,
    )


def run(items_metric, value_metric):
    return json.dumps({ITEMS_METRIC: items_metric, VALUE_METRIC: value_metric})


@pytest.fixture(scope="module")
def source(source_of):
    duplicate_line = lineitem_row(
        10, 1, 7, 1, 10, Decimal("0.25"), "R", (day(2), day(3), day(3))
    )
    return source_of(
        src_region=[(1, "North")],
        src_nation=[(1, "Norland", 1), (2, "Nowhere", None)],
        src_customer=[
            customer_row(1, "Ada", 1, "FLEET", Decimal("-0.50")),
            customer_row(2, "bo", 2, "fleet", 9),
            customer_row(3, "", 1, None, 10),
        ],
        src_orders=[
            (10, 1, "F", 39, NEW_YEARS_EVE),
            (11, 1, "F", 43, day(1)),
            (12, 1, "F ", None, day(1)),
            (20, 2, None, -5, NEW_YEARS_EVE),
            (30, 9, "O", 7, MARCH),
            (40, None, "O", 3, None),
        ],
        src_lineitem=[
            duplicate_line,
            duplicate_line,
            lineitem_row(10, 2, 5, 1, 20, None, "r", (day(3), day(1), day(4))),
            lineitem_row(10, 3, 6, None, 20, dates=[NEW_YEARS_EVE]),
            lineitem_row(11, None, 4, 2, 1),
            lineitem_row(11, None, 8, 2, 20, dates=[day(2)]),
            lineitem_row(20, 1, 7, 2, dates=[day(2)]),
        ],
        src_part=[(7, "Bolt", None, "Acme"), (5, "Nut", None, "Acme")],
        src_supplier=[(1, "Sup")],
        src_partsupp=[(7, 1, 1, 3), (5, 1, 1, None), (7, 2, 1, 1)],
        order_feed=[
            (1, "U", at(1), at(9), 11, 1, "F", 99),
            (2, "U", at(1), at(1), 11, 3, "F", 50),
            (3, "D", at(2), at(2), 30),
            (4, "U", at(2), at(2), 40, None, "F", 3),
        ],
        customer_feed=[
            (1, "U", at(1), at(1), *customer_row(1, "Ada", 1, "FLEET", 5)),
            (2, "D", at(2), at(9), 1),
            (3, "U", at(2), at(2), *customer_row(1, "Ada", 1)),
            (4, "D", at(3), at(3), 1),
            (5, "I", at(4), at(4), *customer_row(1, "Ada", 1)),
            (6, "D", at(1), at(1), 8),
        ],
        run_metadata=[
            ("a", run(0, 39.9)),
            ("b", run(0, "41")),
            ("c", run(2, -41)),
            ("d", "{"),
            ("e", run(2, 1)),
        ],
    )


def test_grain_profile_treats_nulls_as_equal_and_counts_duplicates(spark, source):
    assert_rows(
        exact.profile_grain(spark, source),
        [
            ("src_orders(o_orderkey)", 6, 6, 1, True),
            ("src_orders(o_custkey,o_orderdate)", 6, 5, 2, False),
            ("src_lineitem(l_orderkey)", 7, 3, 4, False),
            ("src_lineitem(l_orderkey,l_linenumber)", 7, 5, 2, False),
            ("src_partsupp(ps_partkey,ps_suppkey)", 3, 3, 1, True),
            ("order_feed(o_orderkey,changed_at)", 4, 3, 2, False),
        ],
    )


def test_relationship_profile_counts_only_matching_join_keys(spark, source, empty):
    assert_rows(
        exact.profile_relationships(spark, source),
        [
            ("src_orders", "src_customer", 2, 3, 1, "N:1"),
            ("src_customer", "src_orders", 2, 1, 3, "1:N"),
            ("src_orders", "customer_feed", 1, 3, 5, "N:M"),
            ("src_orders", "src_lineitem", 3, 1, 4, "1:N"),
            ("src_customer", "src_nation", 2, 2, 1, "N:1"),
            ("src_lineitem", "src_partsupp", 3, 2, 1, "N:1"),
        ],
    )
    assert {row[2:] for row in exact.profile_relationships(spark, empty).collect()} == {
        (0, None, None, None)
    }


def test_column_min_and_max_use_native_type_ordering(spark, source):
    column_filter = "column_name IN ('c_name', 'c_acctbal', 'c_phone', 'o_orderdate', 'l_linenumber')"
    assert_rows(
        exact.profile_columns(spark, source).filter(column_filter).drop("table_name"),
        [
            ("c_name", 3, 0, 3, "", "bo"),
            ("c_acctbal", 3, 0, 3, "-0.50", "10.00"),
            ("c_phone", 3, 3, 0, None, None),
            ("o_orderdate", 6, 1, 3, "2023-12-31", "2024-03-01"),
            ("l_linenumber", 7, 2, 3, "1", "3"),
        ],
    )


def test_accepted_values_require_exact_match_but_allow_nulls(spark, source):
    failed_df = (
        inputs.check_accepted_values(spark, source)
        .filter("NOT passed")
        .select("subject", "observed", "example")
    )
    assert_rows(
        failed_df,
        [
            ("src_customer.c_mktsegment", 1.0, "fleet"),
            ("src_orders.o_orderstatus", 1.0, "F "),
            ("src_lineitem.l_returnflag", 1.0, "r"),
        ],
    )


def test_drift_fails_at_exact_threshold_and_does_not_compare_across_corrupt_runs(
    spark, source
):
    assert_rows(
        monitoring.run_history_drift(spark, source),
        [
            ("b", ITEMS_METRIC, "a", 0.0, 0.0, 0.0, True),
            ("b", VALUE_METRIC, "a", 39.0, 41.0, 5.0, False),
            ("c", ITEMS_METRIC, "b", 0.0, 2.0, 100.0, False),
            ("c", VALUE_METRIC, "b", 41.0, -41.0, None, False),
        ],
    )


@pytest.mark.parametrize(
    "run_id, expected",
    [
        ("a", [("a", ITEMS_METRIC, "ok", 0.0, 0), ("a", VALUE_METRIC, "ok", 39.9, 39)]),
        ("d", [("d", None, "corrupt", None, None)]),
        ("A", []),
    ],
)
def test_run_history_lookup_by_id(spark, source, run_id, expected):
    assert_rows(monitoring.run_history_by_id(spark, source, run_id), expected)


def test_scd2_ignores_untracked_and_superseded_changes_and_leaves_gap_after_delete(
    spark, source
):
    assert_rows(
        timeline.dim_customer_history(spark, source),
        [
            (1, 1, "Ada", 1, "FLEET", None, at(2), False),
            (1, 2, "Ada", 1, None, at(2), at(3), False),
            (1, 3, "Ada", 1, None, at(4), None, True),
            (2, 1, "bo", 2, "fleet", None, None, True),
            (3, 1, "", 1, None, None, None, True),
        ],
    )


def test_version_diff_excludes_unchanged_customers_including_null_key(spark, source):
    assert_rows(
        mart.outreach_version_diff(spark, source),
        [
            (1, "changed", 41.0, 39.0, 2.0, 4.0),
            (3, "added", None, 50.0, None, 0.0),
            (9, "removed", 7.0, *[None] * 3),
        ],
    )


def test_outreach_definitions_differ_on_null_line_numbers_and_unknown_customers(
    spark, source
):
    assert_rows(
        reconcile.outreach_definition_diff(spark, source),
        [
            (1, "differs", 41.0, 41.0, 2.0, 3.0),
            (9, "only_layered", 7.0, None, None, None),
            (None, "only_layered", 3.0, None, None, None),
        ],
    )


def test_segment_drift_includes_cutoff_date_and_groups_nulls(spark, source):
    assert_rows(
        reconcile.drift_by_segment(spark, source),
        [
            ("North", "FLEET", VALUE_METRIC, 39.0, 41.0, 5.0, False),
            ("North", "FLEET", ITEMS_METRIC, 4.0, 2.0, 200 / 3, False),
            (None, "fleet", VALUE_METRIC, -5.0, -5.0, 0.0, True),
            (None, "fleet", ITEMS_METRIC, 1.0, 1.0, 0.0, True),
            (None, None, VALUE_METRIC, 0.0, 10.0, 100.0, False),
            (None, None, ITEMS_METRIC, 0.0, 0.0, 0.0, True),
        ],
    )


def test_preview_sorts_null_key_last(spark, source):
    expected = [
        (1, "Ada", 39, 43, 41.0, 2.0),
        (2, "bo", -5, -5, -5.0, 1.0),
        (9, None, 7, 7, 7.0, None),
    ]
    assert outreach.outreach_preview(spark, source, rows=3).collect() == expected


def test_rollup_distinguishes_null_geography_from_subtotals(spark, source):
    ada_metrics = (3, 1, 39, 43, 41.0, 2.0)
    bo_metrics = (1, 1, -5, -5, -5.0, 1.0)
    unknown_metrics = (2, 1, 3, 7, 5.0, None)
    assert set(rollups.outreach_by_geography(spark, source).collect()) == {
        (3, "North", "Norland", "FLEET", *ada_metrics),
        (3, None, "Nowhere", "fleet", *bo_metrics),
        (3, None, None, None, *unknown_metrics),
        (2, "North", "Norland", None, *ada_metrics),
        (2, None, "Nowhere", None, *bo_metrics),
        (2, None, None, None, *unknown_metrics),
        (1, "North", None, None, *ada_metrics),
        (1, None, None, None, 3, 2, -5, 7, 5 / 3, 1.0),
        (0, None, None, None, 6, 3, -5, 43, 17.4, 5 / 3),
    }


def test_cumulative_mean_weights_priced_orders_equally(spark, source):
    assert sorted(rollups.customer_monthly_metrics(spark, source).collect()) == [
        (1, DECEMBER, 1, 39, 39, 39.0, 4.0, 39.0),
        (1, JANUARY, 2, 43, 43, 43.0, 0.0, 41.0),
        (2, DECEMBER, 1, -5, -5, -5.0, 1.0, -5.0),
        (9, MARCH, 1, 7, 7, 7.0, None, 7.0),
    ]


def test_cohort_retention_counts_distinct_customers_by_calendar_month(spark, source):
    expected = [
        (DECEMBER, 0, 2, 2, 1.0),
        (DECEMBER, 1, 1, 2, 0.5),
        (MARCH, 0, 1, 1, 1.0),
    ]
    assert_rows(loyalty.customer_cohort_retention(spark, source), expected)


def test_inner_join_requires_matching_customer_and_line_item(spark, source):
    expected = [(1, "Ada", 10, 39, 4), (1, "Ada", 11, 43, 2), (2, "bo", 20, -5, 1)]
    assert sorted(orders.customer_orders_inner(spark, source).collect()) == expected


def test_receipt_on_commit_date_is_not_late(spark, source):
    expected = {
        (1, "Sup", 3, 1, 35, 1 / 3, 2 / 3),
        (2, None, 3, 2, 21, None, 0.0),
        (None, None, 1, 1, 20, None, 0.0),
    }
    assert set(products.supplier_metrics(spark, source).collect()) == expected


def test_margins_include_only_lines_with_price_and_cost(spark, source):
    missing_cost_rows = [
        (None, year, 1, 0, None, None, None) for year in (2023, 2024, None)
    ]
    assert set(products.brand_margin_metrics(spark, source).collect()) == {
        ("Acme", 2024, 4, 2, 15, 12, 3),
        *missing_cost_rows,
    }


def test_top_products_break_ties_by_smaller_key(spark, source):
    expected = [
        (1, 1, 5, "Nut", 20, 1),
        (1, 2, 6, None, 20, 1),
        (1, 3, 7, "Bolt", 20, 1),
    ]
    assert sorted(products.customer_top_products(spark, source).collect()) == expected


def test_line_is_open_before_ship_date_and_overdue_after_commit_date(spark, source):
    assert set(
        backlog.order_backlog_daily(spark, source, None, day(1), day(3)).collect()
    ) == {
        (day(1), "North", 5, 2, 1, 0, 61),
        (day(2), "North", 2, 2, 1, 1, 21),
        (day(3), "North", 1, 1, 1, 0, 1),
        (day(1), None, 1, 1, 1, 0, 0),
    }
