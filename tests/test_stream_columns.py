"""Tests for schema evolution in streaming ingestion."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.jobs.deliveries import DeliveryLog, check_deliveries
from orderlake.quality.gate import CheckFailed, enforce
from orderlake.streaming import order_feed, refresh
from tests.support import assert_rows, make_df

KEYS_SCHEMA = "o_orderkey long, o_custkey long"


@pytest.fixture
def deliver(spark, tmp_path):
    def write_delivery(role, name, schema, *rows):
        make_df(spark, schema, rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing/{role}/{name}"
        )
        return f"{tmp_path}/landing"

    return write_delivery


def test_refresh_evolves_schema_and_quarantines_incompatible_files(
    spark, empty, warehouse, deliver
):
    def run_refresh(minute):
        mart_df = refresh.scheduled_refresh(
            spark, empty, warehouse.root, landing, None, datetime(2024, 7, 1, 0, minute)
        )
        return mart_df.drop("customer_name")

    assert check_deliveries(spark, warehouse.root).isEmpty()
    landing = deliver(
        "orders",
        "narrow",
        "o_orderkey int, o_custkey int, o_totalprice decimal(5,1)",
        (1, 7, 2),
    )
    deliver("lineitem", "first", "l_orderkey long, l_linenumber int", (1, 1), (2, 1))
    assert_rows(run_refresh(0), [(7, 2, 2, 2.0, 1.0)])
    enforce(check_deliveries(spark, warehouse.root))
    initial_files = set(warehouse.read(refresh.ORDERS_TABLE).inputFiles())

    precise_price = Decimal("0.0625")
    special_char_name = "day [2] 100% {a,b}+"
    deliver(
        "orders",
        special_char_name,
        f"{KEYS_SCHEMA}, o_totalprice decimal(20,4), o_channel string",
        (2, 7, precise_price, "web"),
    )
    deliver("orders", "lossy", f"{KEYS_SCHEMA}, o_totalprice string", (3, 7, "n/a"))
    deliver("lineitem", "second", "l_orderkey long, l_linenumber long", (2, 2**40))
    assert_rows(run_refresh(1), [(7, precise_price, 2, 1.03125, 1.5)])

    orders_df = warehouse.read(refresh.ORDERS_TABLE)
    assert_rows(
        orders_df.select("order_key", "totalprice", "channel"),
        [(1, 2, None), (2, precise_price, "web")],
    )
    assert initial_files < set(orders_df.inputFiles())
    assert_rows(
        warehouse.read(refresh.LINES_TABLE).select("linenumber"), [(1,), (1,), (2**40,)]
    )
    (quarantined_df,) = DeliveryLog(refresh.ORDERS_TABLE).quarantine(
        warehouse.snapshot()
    )
    assert_rows(quarantined_df, [(3, 7, "n/a")])
    report_df = check_deliveries(spark, warehouse.root)
    assert_rows(
        report_df.filter("change != 'dropped'").select(
            "subject", "column_name", "change", "passed"
        ),
        [
            (refresh.ORDERS_TABLE, "totalprice", "widened", True),
            (refresh.ORDERS_TABLE, "channel", "added", True),
            (refresh.ORDERS_TABLE, "totalprice", "refused", False),
            (refresh.LINES_TABLE, "linenumber", "widened", True),
        ],
    )
    with pytest.raises(CheckFailed):
        enforce(report_df)


def test_bronze_feed_preserves_added_column_and_deduplicates_changes(
    warehouse, deliver
):
    base_schema = "feed_id long, change_type string, o_orderkey long"
    order_feed.update_bronze_feed(
        warehouse, deliver("order_feed", "deletes", base_schema, (1, "D", 10))
    )
    landing = deliver(
        "order_feed",
        "later",
        f"{base_schema}, o_tags array<string>",
        (1, "D", 10),
        (2, "I", 20, ["rush"]),
    )
    order_feed.update_bronze_feed(warehouse, landing)
    bronze_df = warehouse.read(order_feed.BRONZE_TABLE)
    assert_rows(
        bronze_df.select("feed_id", "customer_key", "tags"),
        [(1, None, None), (2, None, ["rush"])],
    )
