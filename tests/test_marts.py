"""Mart edge cases that the sample data does not cover."""

import re
from datetime import timedelta
from decimal import Decimal

from orderlake.definitions import get_sql_definition
from orderlake.marts.call_lists import outreach_call_lists
from orderlake.marts.loyalty import EXTRACT_DAY, lapsed_customers
from orderlake.marts.products import customer_top_products
from tests.support import assert_matches_sql, assert_rows, physical_plan, settings


def test_customer_lapses_only_after_more_than_three_median_gaps(spark, source_of):
    days_ago = {
        "exactly three gaps": [30, 40, 50],
        "one day more": [31, 41, 51],
        "even number of gaps": [8, 9, 11, 14, 114],
        "only two order days": [500, 500, 501],
    }
    orders = [
        (key, EXTRACT_DAY - timedelta(days))
        for key, history in enumerate(days_ago.values())
        for days in history
    ]
    source = source_of(
        src_customer=list(enumerate(days_ago)),
        src_orders=[
            (order_key, key, "F", None, day)
            for order_key, (key, day) in enumerate(orders)
        ],
    )
    lapsed_df = lapsed_customers(spark, source).select(
        "customer_name", "median_gap_days", "silent_days"
    )
    assert_rows(
        lapsed_df, [("one day more", 10.0, 31), ("even number of gaps", 2.5, 8)]
    )


def test_call_lists_rank_by_exact_mean_when_doubles_are_equal(spark, source_of):
    price = Decimal("9000000000000.00")
    cent = Decimal("0.01")
    orders = [
        (key, price + cent * (index == 0))
        for key, count in ((1, 101), (2, 100))
        for index in range(count)
    ]
    source = source_of(
        # The phone numbers are synthetic.
        src_customer=[(1, "Ada", None, 1, "555-0101"), (2, "Bo", None, 1, "555-0102")],
        src_orders=[
            (order_key, key, "F", amount)
            for order_key, (key, amount) in enumerate(orders)
        ],
    )
    first, second = outreach_call_lists(spark, source).orderBy("call_rank").collect()
    assert first.avg_order_value == second.avg_order_value
    assert (first.customer_name, second.customer_name) == ("Bo", "Ada")


def test_top_products_partition_count_scales_with_row_count(spark_at_scale, source_of):
    source = source_of(
        src_orders=[(order, order % 7) for order in range(200)],
        src_lineitem=[
            (line % 200, line % 6, 1, 1, 1, line % 11) for line in range(1000)
        ],
    )
    with settings(spark_at_scale, {"spark.orderlake.rowsPerTask": "50"}):
        top_df = customer_top_products(spark_at_scale, source)
    partition_counts = re.findall(
        r"hashpartitioning\(order_key.*, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(top_df),
    )
    assert partition_counts and int(partition_counts[0]) >= 20
    assert_matches_sql(top_df, get_sql_definition(customer_top_products), source)
