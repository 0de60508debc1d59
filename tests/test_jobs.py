"""Test the warehouse state after batch jobs are rerun, rejected or interrupted."""

from datetime import datetime

import pytest

from orderlake.history import monitoring, store
from orderlake.jobs import current, ingest, layers, publish
from orderlake.jobs.outreach import customer_outreach_metrics
from orderlake.marts import call_lists, rollups
from orderlake.operators.columns import ColumnError
from orderlake.plans.model import Model
from orderlake.plans.outreach import MART_TABLE
from orderlake.quality import audit
from orderlake.quality.gate import CheckFailed
from orderlake.sources.catalog import Source
from orderlake.sources.files import Folder
from orderlake.sources.warehouse import Transaction
from tests.support import SimulatedCrash, assert_rows, crash_after_call


@pytest.fixture(scope="module")
def two_names(source_of):
    return source_of(src_customer=[(1, "Ada"), (1, "Ada Ltd")], src_orders=[(10, 1)])


def run_ids(warehouse):
    return sorted(
        run.run_id for run in store.read_history(warehouse.snapshot()).collect()
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (customer_outreach_metrics, MART_TABLE),
        (publish.publish_outreach, publish.PUBLISHED_TABLE),
        (rollups.outreach_all_customers, rollups.ALL_CUSTOMERS_TABLE),
    ],
)
def test_duplicate_customer_key_fails_job_before_table_is_committed(
    spark, two_names, warehouse, job, table
):
    with pytest.raises(CheckFailed, match="unique"):
        job(spark, two_names, warehouse.root)
    assert table not in warehouse.snapshot()


def test_outreach_job_checks_drift_without_recording_run(
    spark, tiny, sample, warehouse
):
    publish.publish_outreach(spark, sample, warehouse.root, "2024-07-01-00-00")
    customer_outreach_metrics(spark, sample, warehouse.root)
    with pytest.raises(CheckFailed, match="drift"):
        customer_outreach_metrics(spark, tiny, warehouse.root)
    assert run_ids(warehouse) == ["2024-07-01-00-00"]


def test_failed_audit_blocks_publish_until_threshold_is_disabled(
    spark, tiny, sample, warehouse
):
    first_df = publish.publish_outreach(spark, tiny, warehouse.root, "2024-07-01-00-00")
    with pytest.raises(CheckFailed):
        publish.publish_outreach(spark, sample, warehouse.root, "2024-07-02-00-00")
    assert_rows(publish.read_published_mart(warehouse), first_df)
    assert run_ids(warehouse) == ["2024-07-01-00-00"]
    unassigned_df = Model(spark, sample).fct_orders.filter("customer_key IS NULL")
    quarantined_df = warehouse.read(publish.UNASSIGNED_ORDERS_TABLE)
    assert_rows(
        quarantined_df.filter("run_id = '2024-07-02-00-00'").drop("run_id"),
        unassigned_df,
    )

    second_df = publish.publish_outreach(
        spark, sample, warehouse.root, "2024-07-02-00-00", threshold=None
    )
    assert second_df.first().run_id == run_ids(warehouse)[-1] == "2024-07-02-00-00"


def test_rejected_run_preserves_quarantined_orders(spark, sample, warehouse):
    model = Model(spark, sample)

    def publish_run(run_id, predicate):
        orders_df = model.fct_orders.filter(predicate)
        publish.write_audit_publish(
            warehouse, orders_df, model.fct_lineitem, model.dim_customer, run_id
        )

    publish_run("2024-07-01-00-00", "orderdate <= '2024-05-31'")
    publish_run("2024-07-01-10-00", "true")
    with pytest.raises(CheckFailed):
        publish_run("2024-07-01-20-00", "orderdate <= '2020-12-31'")
    quarantined_df = (
        warehouse.read(publish.UNASSIGNED_ORDERS_TABLE).drop("run_id").distinct()
    )
    assert quarantined_df.count() == 18
    assert_rows(quarantined_df, model.fct_orders.filter("customer_key IS NULL"))


def test_monitoring_reads_runs_recorded_by_publish(spark, source_of, warehouse):
    assert (
        not monitoring.check_mart_freshness(spark, warehouse.root, datetime(2024, 7, 1))
        .first()
        .passed
    )
    first = "2024-07-01-00-00"
    second = "2024-07-01-12-01"
    for run_id, price in ((first, 99), (second, 101)):
        source = source_of(src_orders=[(1, 1, "F", price)], src_lineitem=[(1, 1, 1, 1)])
        publish.publish_outreach(spark, source, warehouse.root, run_id)
    latest_df = monitoring.run_history_latest(spark, warehouse.root)
    assert_rows(latest_df.select("run_id", "metric_long"), [(second, 1), (second, 101)])
    assert_rows(
        monitoring.compare_runs(spark, warehouse.root, first).select("pct_diff"),
        [(0.0,), (2.0,)],
    )
    assert_rows(
        monitoring.run_sla_breaches(spark, warehouse.root),
        [(second, first, 721, datetime(2024, 7, 1, 12))],
    )
    assert_rows(
        monitoring.published_runs(spark, warehouse.root),
        [
            (first, 99, 1.0, None, None, None, None, False, False),
            (second, 101, 1.0, first, 2.0, 0.0, 721, True, True),
        ],
    )
    freshness_df = monitoring.check_mart_freshness(
        spark, warehouse.root, [datetime(2024, 7, 2, 0, 1, s) for s in (0, 1)]
    )
    due = datetime(2024, 7, 1, 22, 1)
    assert_rows(
        freshness_df.select("passed", "latest_run_id", "next_run_due"),
        [(True, second, due), (False, second, due)],
    )
    report_df = audit.validate_outreach(
        spark, source_of(src_orders=[(1, 1, "F", 303)]), warehouse_root=warehouse.root
    )
    assert_rows(report_df.filter("NOT passed").select("observed"), [(100.0,), (100.0,)])


def test_resent_lines_are_deduplicated_and_rerun_ingests_late_records(
    spark, source_of, warehouse
):
    def make_record(record_id, day, text):
        return record_id, "lines.txt", datetime(2024, 7, day), text + "|" * 12

    now = datetime(2024, 7, 9)
    tables = {
        "src_orders": [(1, 1)],
        "src_lineitem": [(1, 1, 1, 1)] * 2,
        "order_feed": [(1, "I", now, now, 2, 2)],
    }
    records = [
        make_record(1, 5, "2|1|1|1"),
        make_record(2, 6, "2|1|1|1"),
        make_record(3, 6, "2|1|1|x"),
        make_record(4, 1, "2|1|1|01"),
    ]
    for record_count, expected_avg in ((3, 1.0), (4, 2.0)):
        source = source_of(**tables, line_export=records[:record_count])
        mart_df = current.outreach_with_exported_lines(
            spark, source, warehouse.root, now.replace(hour=record_count), None
        )
        assert_rows(
            mart_df.select("customer_key", "avg_num_items_per_order"),
            [(1, 2.0), (2, expected_avg)],
        )
    assert_rows(warehouse.read(ingest.REJECTED_LINES_TABLE).select("record_id"), [(3,)])


def test_publish_allows_retry_after_crash_but_rejects_duplicate_stale_or_invalid_ids(
    spark, tiny, warehouse, monkeypatch
):
    crash_after_call(monkeypatch, store, "record_run", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        publish.publish_outreach(spark, tiny, warehouse.root, "2024-07-02-00-00")
    assert (
        publish.PUBLISHED_TABLE not in warehouse.snapshot() and run_ids(warehouse) == []
    )
    monkeypatch.undo()
    publish.publish_outreach(spark, tiny, warehouse.root, "2024-07-02-00-00")
    for run_id in ("2024-07-02-00-00", "2024-07-01-00-00", "tomorrow"):
        with pytest.raises(store.RunRefused):
            publish.publish_outreach(spark, tiny, warehouse.root, run_id)


def test_resumed_build_keeps_completed_tables_and_new_build_overwrites_them(
    spark, tiny, empty, warehouse, monkeypatch
):
    crash_after_call(
        monkeypatch,
        Transaction,
        "replace",
        lambda _, name, *args: name == "wide_orders",
    )
    with pytest.raises(SimulatedCrash):
        layers.materialize_layers(spark, tiny, warehouse.root)
    crash_snapshot = warehouse.snapshot()
    assert "fct_orders" in crash_snapshot and "wide_orders" not in crash_snapshot
    monkeypatch.undo()

    totals = {
        row.dataset: row[1:]
        for row in layers.materialize_layers(spark, tiny, warehouse.root).collect()
    }
    assert all(
        warehouse.snapshot().partitions(table) == crash_snapshot.partitions(table)
        for table in crash_snapshot.tables()
    )
    assert totals["bronze_orders"] == totals["fct_orders"] == totals["wide_orders"]
    assert {
        row.row_count
        for row in layers.materialize_layers(spark, empty, warehouse.root).collect()
    } == {0}


def test_build_restarts_from_corrected_source_after_failed_check(
    spark, two_names, empty, warehouse
):
    with pytest.raises(CheckFailed):
        layers.materialize_layers(spark, two_names, warehouse.root)
    assert MART_TABLE not in warehouse.snapshot()
    assert layers.materialize_layers(spark, empty, warehouse.root).count() == 11


def test_bronze_load_overwrites_previous_load(spark, tiny, warehouse):
    assert_rows(
        ingest.bronze_load(spark, tiny, warehouse.root),
        ingest.bronze_load(spark, tiny, warehouse.root),
    )
    assert_rows(warehouse.read("orders"), Source(tiny).read(spark, "orders"))


@pytest.mark.parametrize("job", [ingest.bronze_load, ingest.bronze_orders_conformed])
def test_missing_order_key_column_aborts_load(spark, tiny, warehouse, job):
    with pytest.raises(ColumnError):
        job(spark, Source(tiny, {"orders": "src_customer"}), warehouse.root)
    assert warehouse.snapshot().tables() == []


def test_reloading_line_export_appends_only_new_records(spark, awkward, warehouse):
    records_df = Source(awkward).read(spark, "line_export")
    ingest.load_line_export(
        warehouse, records_df.filter("record_id BETWEEN 100 AND 500")
    )
    for _ in range(2):
        loaded_df = ingest.bronze_line_export_load(spark, awkward, warehouse.root)
    assert_rows(loaded_df, ingest.bronze_line_export_load(spark, awkward))
    rejected_df = warehouse.read(ingest.REJECTED_LINES_TABLE)
    assert_rows(
        rejected_df.drop("reason"),
        records_df.join(loaded_df.filter("status != 'ok'"), "record_id", "semi"),
    )


def test_wide_lineitem_shares_data_files_with_fct_lineitem(spark, tiny, warehouse):
    fact_df = layers.fct_lineitem(spark, tiny, warehouse.root)
    assert warehouse.read("wide_lineitem").inputFiles() == fact_df.inputFiles()


def test_call_lists_are_partitioned_by_nation_and_overwrite_previous_output(
    spark, sample, awkward, warehouse
):
    call_lists.outreach_call_lists(spark, sample, warehouse.root)
    rows = call_lists.outreach_call_lists(
        spark, awkward, warehouse.root, per_nation=1
    ).collect()
    names = Folder(spark, warehouse.snapshot().folder(call_lists.CALL_LISTS)).names()
    partition_dirs = [name for name in names if name.startswith("nationkey=")]
    assert len(partition_dirs) == len(rows) == len({row.nationkey for row in rows})
