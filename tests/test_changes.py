import random
import re
from datetime import datetime
from decimal import Decimal
from functools import partial
from unittest.mock import create_autospec

import pytest

from orderlake.changes import capture, mart, restatement, totals, upserts
from orderlake.changes.tables import RANGE_ROWS_SETTING, KeyedTable
from orderlake.changes.totals import CustomerTotals
from orderlake.plans.model import Model
from orderlake.sources.warehouse import Transaction, Warehouse
from tests.support import (
    assert_rows,
    make_df,
    physical_plan,
    settings,
    submit_concurrently,
)

TABLE = KeyedTable("things", "key")
CHANGES_SCHEMA = (
    "feed_id long, change_type string, changed_at timestamp_ntz, key long, value string"
)


def at(hour):
    return datetime(2024, 7, 1, hour)


@pytest.mark.parametrize(
    "session, seed", [("spark", 0), ("spark_at_scale", 1), ("spark_at_scale", 2)]
)
def test_merge_handles_out_of_order_and_duplicate_changes(
    request, tmp_path, session, seed
):
    spark = request.getfixturevalue(session)
    changes = [
        (1, "D", at(5), 1, None),
        (2, "U", at(4), 1, "older than the delete"),
        (3, "D", at(1), 2, None),
        (4, "I", at(2), 2, "back again"),
        (5, "U", at(3), 3, "loses the tie"),
        (6, "U", at(3), 3, None),
        (7, "U", at(1), 8, "never inserted"),
        (8, "D", at(1), 9, None),
    ]
    shuffled_changes = random.Random(seed).sample(changes * 2, 16)
    warehouse = Warehouse(spark, str(tmp_path))
    for start in range(0, 16, 4):
        with warehouse.change() as txn:
            TABLE.load(
                txn,
                make_df(
                    spark,
                    "key long, value string",
                    [(key, "extract") for key in (1, 2, 3, 4)],
                ),
            )
            TABLE.merge(
                txn, make_df(spark, CHANGES_SCHEMA, shuffled_changes[start : start + 4])
            )
    assert_rows(
        TABLE.read(warehouse.snapshot()),
        [(2, "back again"), (3, None), (4, "extract"), (8, "never inserted")],
    )


def test_merge_rewrites_only_affected_ranges_and_reads_do_not_shuffle(
    spark_at_scale, tmp_path
):
    spark = spark_at_scale
    with Warehouse(spark, str(tmp_path)).change() as txn:
        TABLE.load(
            txn,
            make_df(
                spark,
                "key long, value string",
                [(key, "extract") for key in range(200)],
            ),
        )
        before = txn.partitions(TABLE.name)
        assert (
            TABLE.merge(
                txn, make_df(spark, CHANGES_SCHEMA, [(1, "D", at(5), 1)])
            ).count()
            == 1
        )
        after = txn.partitions(TABLE.name)
        assert len(after) == 4 and [
            label for label in after if after[label] != before[label]
        ] == ["0"]
        assert (
            TABLE.merge(
                txn,
                make_df(
                    spark,
                    CHANGES_SCHEMA,
                    [(1, "D", at(5), 1), (2, "U", at(4), 1, "late")],
                ),
            ).count()
            == 0
        )
        assert txn.partitions(TABLE.name) == after
    assert "Exchange" not in physical_plan(TABLE.read(txn))
    assert_rows(TABLE.read(txn), [(key, "extract") for key in range(200) if key != 1])


def test_large_table_is_loaded_and_merged_without_shuffle(
    spark_at_scale, tmp_path, monkeypatch
):
    spark = spark_at_scale
    schema = "key long, value string"
    write_spy = create_autospec(
        Transaction._write_labelled, side_effect=Transaction._write_labelled
    )
    monkeypatch.setattr(Transaction, "_write_labelled", write_spy)
    old = dict.fromkeys([None, *range(900)], "old")
    new = dict.fromkeys([None, *range(0, 1000, 3)], "new")
    deleted_keys = range(1, 900, 3)
    with settings(spark, {RANGE_ROWS_SETTING: "300"}), Warehouse(
        spark, str(tmp_path)
    ).change() as txn:
        TABLE.load(txn, make_df(spark, schema, old.items()).coalesce(2))
        TABLE.replace_keys(
            txn,
            make_df(spark, "key long", zip([*new, *deleted_keys])),
            make_df(spark, schema, new.items()),
        )
    assert_rows(
        TABLE.read(txn),
        [row for row in (old | new).items() if row[0] not in deleted_keys],
    )
    plans = [physical_plan(call.args[2]) for call in write_spy.call_args_list]
    assert len(plans) == 2 and not any(re.search(r"\bExchange", plan) for plan in plans)


def test_merge_handles_more_ranges_than_fit_in_one_rewrite(spark_at_scale, tmp_path):
    spark = spark_at_scale
    changed_keys = [*range(0, 1000, 7), *range(1000, 1200)]
    with Warehouse(spark, str(tmp_path)).change() as txn:
        TABLE.load(txn, make_df(spark, "key long, value string", zip(range(1000))))
        TABLE.merge(
            txn,
            make_df(
                spark,
                CHANGES_SCHEMA,
                [(key, "U", at(1), key, "new") for key in changed_keys],
            ),
        )
    assert_rows(
        TABLE.read(txn),
        (dict.fromkeys(range(1000)) | dict.fromkeys(changed_keys, "new")).items(),
    )


def test_sparse_inserts_do_not_create_a_range_per_key(spark, warehouse):
    sparse_inserts = [(i, "I", at(1), i * 2**58, "new") for i in range(-31, 32)]
    with warehouse.change() as txn:
        TABLE.load(txn, make_df(spark, "key long, value string", [(1, "a"), (2, "b")]))
        TABLE.merge(txn, make_df(spark, CHANGES_SCHEMA, sparse_inserts))
    assert len(txn.partitions(TABLE.name)) == 1 and TABLE.read(txn).count() == 65


def test_ranges_stay_balanced_with_outlier_keys_and_split_only_when_oversized(
    spark_at_scale, tmp_path
):
    spark = spark_at_scale
    keys = [-(2**63), *range(500), 2**50, 2**63 - 1]
    inserted_keys = range(2**40, 2**40 + 300)
    with Warehouse(spark, str(tmp_path)).change() as txn:
        TABLE.load(txn, make_df(spark, "key long, value string", zip(keys)))
        before = txn.partitions(TABLE.name)
        TABLE.merge(
            txn,
            make_df(
                spark, CHANGES_SCHEMA, [(key, "I", at(1), key) for key in inserted_keys]
            ),
        )
    after = txn.partitions(TABLE.name)
    assert (
        len(before) == 11
        and sum(after.get(label) != before[label] for label in before) == 1
    )
    assert (
        max(
            row[1]
            for row in txn.read(TABLE.name)
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        <= 55
    )
    assert len(after) == 17
    assert_rows(TABLE.read(txn).select("key"), zip([*keys, *inserted_keys]))


def test_replace_keys_deletes_keys_without_replacement_rows(spark, warehouse):
    with warehouse.change() as txn:
        TABLE.load(
            txn,
            make_df(spark, "key long, value string", [(None, "a"), (1, "b"), (2, "c")]),
        )
        TABLE.replace_keys(
            txn,
            make_df(spark, "key long", [(None,), (1,)]),
            make_df(spark, "key long, value string", [(None, "new")]),
        )
    assert_rows(TABLE.read(warehouse.snapshot()), [(None, "new"), (2, "c")])


FEED_JOBS = [
    upserts.fct_orders_upsert,
    upserts.dim_customer_upsert,
    upserts.wide_orders_upsert,
    mart.outreach_incremental_refresh,
]


@pytest.fixture(scope="module")
def reruns(spark, awkward, awkward_earlier, tmp_path_factory):
    earlier_source = awkward_earlier("order_feed", "customer_feed")

    def rerun(job, root):
        job(spark, earlier_source, root, batches=1)
        return job(spark, awkward, root, batches=1)

    yield from submit_concurrently(
        {
            job: partial(rerun, job, str(tmp_path_factory.mktemp("rerun")))
            for job in FEED_JOBS
        }
    )


def test_next_run_applies_late_changes_from_lagging_feed(spark, source_of, warehouse):
    tables = {"src_orders": [(10, 1)], "order_feed": [(1, "I", at(9), at(9), 20, 2)]}
    customer_changes = [
        (1, "U", at(1), at(1), 1, "Ada"),
        (2, "I", at(2), at(2), 2, "Bo"),
    ]
    for landed_changes in (customer_changes[:1], customer_changes):
        result = upserts.wide_orders_upsert(
            spark,
            source_of(**tables, customer_feed=landed_changes),
            warehouse.root,
            batches=1,
        )
    assert_rows(result.select("order_key", "name"), [(10, "Ada"), (20, "Bo")])


def test_reassigned_order_refreshes_only_old_and_new_customer(
    spark, source_of, monkeypatch
):
    metrics_spy = create_autospec(
        CustomerTotals.metrics, side_effect=CustomerTotals.metrics
    )
    monkeypatch.setattr(CustomerTotals, "metrics", metrics_spy)
    source = source_of(
        src_orders=[(10, 1), (20, 2), (30, 3)],
        order_feed=[(1, "U", at(1), at(1), 10, 2)],
    )
    assert_rows(
        mart.outreach_incremental_refresh(spark, source).select("customer_key"),
        [(2,), (3,)],
    )
    assert_rows(metrics_spy.call_args.args[-1], [(1,), (2,)])


def test_totals_aggregate_nulls_duplicates_and_deletes_without_join(spark):
    def make_deltas(rows, sign):
        return totals._compute_order_deltas(
            make_df(spark, "customer_key long, totalprice decimal(15,2)", rows), sign
        )

    five, seven = Decimal(5), Decimal(7)
    inserts_df = make_deltas(
        [(None, five), (None, five), (1, None), (2, five), (3, five), (3, seven)], 1
    )
    totals_df = totals._aggregate_totals(
        inserts_df.union(make_deltas([(2, five), (3, five)], -1))
    )
    assert "Join" not in physical_plan(totals_df)
    expected = [
        (None, 2, 10, [(-1, -5, 2, False), (1, 5, 2, False)]),
        (1, 1, None, None),
        (3, 1, 7, [(-1, -7, 1, False), (1, 7, 1, False)]),
    ]
    assert_rows(
        totals_df.select("customer_key", "order_count", "price_sum", "ends"), expected
    )
    assert totals._aggregate_totals(make_deltas([], 1)).isEmpty()


def test_mart_refreshes_idempotently_from_full_extracts(spark, source_of, warehouse):
    line_items = {"src_lineitem": [(10, 1, 1, 1), (30, 1, 1, 1), (30, 1, 1, 2)]}
    old = source_of(
        **line_items,
        src_orders=[(10, 1, "F", 5), (20, 2, "F", 7)],
        src_customer=[(1, "Ada"), (2, "Bo")]
    )
    new = source_of(
        **line_items,
        src_orders=[(10, 2, "F", 5), (30, None, "F", 9)],
        src_customer=[(2, "bo")]
    )
    expected = [(2, "bo", 5, 5, 5.0, 1.0), (None, None, 9, 9, 9.0, 2.0)]
    assert_rows(
        capture.outreach_from_extracts(spark, new, old, at(1), warehouse.root), expected
    )
    before = warehouse.snapshot().entries
    assert_rows(
        capture.outreach_from_extracts(spark, new, old, at(1), warehouse.root), expected
    )
    assert warehouse.snapshot().entries == before
    assert_rows(
        capture.outreach_from_extracts(spark, old, new, at(2), warehouse.root),
        Model(spark, old).outreach_mart,
    )


def test_captured_changes_reproduce_new_extract_and_are_stored_once(
    spark, source_of, warehouse
):
    old = source_of(
        src_orders=[
            (1, None, "F"),
            (2, 7, "F"),
            (3, 7, "F", None, None, None, ""),
            (4,),
        ]
    )
    new = source_of(src_orders=[(1, None, "F"), (2, None, "f"), (3, 7, "F"), (5,)])
    for _ in range(2):
        changes = capture.capture_order_extract(spark, new, old, at(1), warehouse.root)
    assert_rows(
        changes.select("order_key", "change_type", "changed_columns"),
        [
            (2, "U", "customer_key,orderstatus"),
            (3, "U", "clerk"),
            (4, "D", None),
            (5, "I", None),
        ],
    )
    with warehouse.change() as txn:
        upserts.FCT_ORDERS.load(txn, Model(spark, old).fct_orders)
        upserts.FCT_ORDERS.merge(txn, txn.read(capture.CAPTURED_FEED_TABLE))
    assert_rows(upserts.FCT_ORDERS.read(txn), Model(spark, new).fct_orders)
    assert capture.capture_order_extract(
        spark, new, new, at(2), warehouse.root
    ).isEmpty()
    capture.capture_order_extract(spark, old, new, at(3), warehouse.root)
    feed = warehouse.read(capture.CAPTURED_FEED_TABLE)
    assert feed.count() == feed.select("feed_id").distinct().count() == 8


def test_restatement_rewrites_only_changed_months_and_is_idempotent(
    spark, sample, warehouse
):
    summary = restatement.summarize_monthly_orders(Model(spark, sample).fct_orders)
    restatement.store_summary(warehouse, summary)
    before = warehouse.snapshot().partitions(restatement.SUMMARY_TABLE)
    restated_rows = restatement.restate_order_months(
        spark, sample, warehouse.root
    ).collect()
    after = warehouse.snapshot().partitions(restatement.SUMMARY_TABLE)
    rewritten_months = {month for month in after if after[month] != before.get(month)}
    assert rewritten_months == {str(row[0] or "undated") for row in restated_rows}

    assert restatement.restate_order_months(spark, sample, warehouse.root).count() == 0
    assert warehouse.snapshot().partitions(restatement.SUMMARY_TABLE) == after
    expected_summary = restatement.summarize_monthly_orders(
        upserts.fct_orders_upsert(spark, sample)
    )
    assert_rows(warehouse.read(restatement.SUMMARY_TABLE), expected_summary)


def test_restatement_drops_month_with_no_remaining_orders(spark, source_of, warehouse):
    source = source_of(
        src_orders=[(1, 1, "F", None, at(0).date()), (2, 1)],
        order_feed=[(1, "D", at(1), at(1), 1)],
    )
    restatement.restate_order_months(spark, source, warehouse.root)
    assert list(warehouse.snapshot().partitions(restatement.SUMMARY_TABLE)) == [
        "undated"
    ]
