"""Tests that streaming results are independent of file splits, arrival order and interruptions."""

import os
import re
import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from orderlake.definitions import get_sql_definition
from orderlake.functions.times import make_run_id
from orderlake.history.store import HISTORY_TABLE, RunRefused
from orderlake.jobs.publish import PUBLISHED_TABLE
from orderlake.quality.gate import CheckFailed
from orderlake.sources.catalog import Source
from orderlake.sources.files import Folder
from orderlake.sources.warehouse import Transaction, Warehouse
from orderlake.streaming import intake, order_feed, refresh, shipments
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    settings,
    submit_concurrently,
    crash_after_call,
)

BACKFILLS = [
    refresh.refresh_outreach,
    order_feed.stream_order_feed_bronze,
    order_feed.stream_wide_orders,
    order_feed.stream_customer_order_values,
    order_feed.stream_feed_lateness,
    shipments.stream_order_line_match,
]


def at(minute):
    return datetime(2024, 7, 1, 0, minute)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def deliver(spark, awkward, landing):
    """Return a function that writes one third of an edge-case table to the landing folder.

    Rows are split by index rather than by key or timestamp, so duplicates also span deliveries.
    """

    def write_delivery(role, split_index):
        df = Source(awkward).read(spark, role)
        df.filter(col("_metadata.row_index") % 3 == split_index).write.mode(
            "append"
        ).parquet(f"{landing}/{role}")

    return write_delivery


def test_failed_drift_check_keeps_ingested_rows_without_publishing_mart(
    spark, awkward, warehouse, landing, deliver
):
    deliver("orders", 0)
    initial_mart_df = refresh.scheduled_refresh(
        spark, awkward, warehouse.root, landing, run_time=at(0)
    )
    initial_totals_files = set(warehouse.read(refresh.TOTALS_TABLE).inputFiles())
    deliver("lineitem", 0)
    with pytest.raises(CheckFailed, match="drift"):
        refresh.scheduled_refresh(spark, awkward, warehouse.root, landing)
    assert_rows(warehouse.read(PUBLISHED_TABLE), initial_mart_df)
    assert warehouse.read(HISTORY_TABLE).count() == 1
    assert warehouse.read(refresh.LINES_TABLE).count() > 0
    assert initial_totals_files < set(warehouse.read(refresh.TOTALS_TABLE).inputFiles())


@pytest.fixture
def copy_lines(warehouse, landing):
    return partial(
        intake.take_in,
        warehouse,
        "copy",
        "lineitem",
        landing,
        lambda txn, batch_df: txn.append("copy", batch_df),
    )


@pytest.mark.parametrize(
    "owner, step",
    [(Transaction, "append"), (Folder, "write_text_once")],
    ids=["before commit", "after commit"],
)
def test_batch_is_ingested_exactly_once_despite_crash_before_or_after_commit(
    spark, awkward, warehouse, deliver, copy_lines, monkeypatch, owner, step
):
    deliver("lineitem", 0)
    copy_lines()
    deliver("lineitem", 1)
    crash_after_call(monkeypatch, owner, step, lambda *_: True)
    with pytest.raises(StreamingQueryException):
        copy_lines()
    monkeypatch.undo()
    deliver("lineitem", 2)
    copy_lines()
    assert_rows(warehouse.read("copy"), Source(awkward).read(spark, "lineitem"))


def test_backlog_is_split_into_batches_without_skipping_old_files(
    spark, awkward, warehouse, landing, deliver, copy_lines
):
    deliver("lineitem", 0)
    copy_lines()
    ingested_files = set(Path(landing).rglob("*.parquet"))
    deliver("lineitem", 1)
    deliver("lineitem", 2)
    for late_file in set(Path(landing).rglob("*.parquet")) - ingested_files:
        os.utime(late_file, (1e9, 1e9))
    with settings(spark, {intake.BATCH_BYTES_SETTING: "1"}):
        copy_lines()
    assert_rows(warehouse.read("copy"), Source(awkward).read(spark, "lineitem"))
    assert len(warehouse.read("copy").inputFiles()) == 3


def test_missing_checkpoint_raises_instead_of_skipping_files(
    spark, warehouse, landing, deliver, copy_lines, tmp_path
):
    deliver("lineitem", 0)
    copy_lines()
    restored_root = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(RuntimeError, match="is gone"):
        intake.take_in(
            Warehouse(spark, str(restored_root)),
            "copy",
            "lineitem",
            landing,
            lambda txn, batch_df: None,
        )


def test_file_from_wrong_table_blocks_ingestion_until_removed(
    spark, awkward, warehouse, landing, deliver, copy_lines
):
    for split_index in range(3):
        deliver("lineitem", split_index)
    misplaced_file = Path(
        shutil.copy(f"{awkward}/src_orders.parquet", f"{landing}/lineitem")
    )
    with pytest.raises(
        StreamingQueryException, match="rows without l_orderkey in .*src_orders.parquet"
    ):
        copy_lines()
    assert "copy" not in warehouse.snapshot()
    misplaced_file.unlink()
    copy_lines()
    assert_rows(warehouse.read("copy"), Source(awkward).read(spark, "lineitem"))


def test_missing_landing_folder_raises_without_publishing(
    spark, awkward, warehouse, landing
):
    with pytest.raises(FileNotFoundError):
        refresh.scheduled_refresh(spark, awkward, warehouse.root, landing + "-typo")
    assert PUBLISHED_TABLE not in warehouse.snapshot()


def test_backfill_is_idempotent_across_delivery_counts(spark, awkward, warehouse):
    job = shipments.stream_order_line_match
    job(spark, awkward, warehouse.root, deliveries=2)
    assert_matches_sql(
        job(spark, awkward, warehouse.root, deliveries=3),
        get_sql_definition(job),
        awkward,
    )


def test_backfilled_job_resumes_from_live_landing_folder(
    spark, tiny, warehouse, landing
):
    backfilled_count = order_feed.stream_order_feed_bronze(
        spark, tiny, warehouse.root
    ).count()
    feed_df = Source(tiny).read(spark, "order_feed")
    feed_df.union(feed_df.withColumn("feed_id", -col("feed_id"))).write.parquet(
        f"{landing}/order_feed"
    )
    order_feed.update_bronze_feed(warehouse, landing)
    assert warehouse.read(order_feed.BRONZE_TABLE).count() == 2 * backfilled_count


@pytest.fixture(scope="module")
def reruns(spark, awkward, awkward_earlier, tmp_path_factory):
    earlier_source = awkward_earlier("order_feed", "src_orders", "src_lineitem")

    def rerun(job, root):
        job(
            spark,
            earlier_source,
            root,
            deliveries=1,
            **{"run_time": at(0)} if job is refresh.refresh_outreach else {},
        )
        return job(spark, awkward, root, deliveries=1)

    yield from submit_concurrently(
        {
            job: partial(rerun, job, str(tmp_path_factory.mktemp("rerun")))
            for job in BACKFILLS
        }
    )


def test_backfill_rejects_archive_with_removed_rows(
    spark, awkward, awkward_earlier, warehouse
):
    order_feed.stream_order_feed_bronze(spark, awkward, warehouse.root, deliveries=1)
    with pytest.raises(intake.ArchiveChanged):
        order_feed.stream_order_feed_bronze(
            spark, awkward_earlier("order_feed"), warehouse.root
        )


def test_initial_load_is_idempotent_and_records_no_future_runs(spark, tiny, warehouse):
    for _ in range(2):
        refresh.refresh_outreach(spark, tiny, warehouse.root, deliveries=2)
    run_ids = [run.run_id for run in warehouse.read(HISTORY_TABLE).collect()]
    assert len(run_ids) == 2 and max(run_ids) <= make_run_id()


def test_scheduled_refresh_compacts_rows_at_most_once_and_rejects_same_minute_rerun(
    spark, awkward, warehouse, landing, deliver, monkeypatch
):
    monkeypatch.setattr(refresh, "MAX_FOLDERS", 1)
    run_refresh = partial(
        refresh.scheduled_refresh, spark, awkward, warehouse.root, landing, None
    )
    files = []
    for minute in range(4):
        deliver("lineitem", 0)
        run_refresh(at(minute))
        files.append(set(warehouse.read(refresh.LINES_TABLE).inputFiles()))
    assert not files[0] <= files[1] and not files[2] <= files[3] and files[1] < files[3]
    deliver("orders", 0)
    with pytest.raises(RunRefused):
        run_refresh(at(3))
    assert (
        warehouse.read(PUBLISHED_TABLE).isEmpty() and not run_refresh(at(4)).isEmpty()
    )
    assert (
        warehouse.read(refresh.LINES_TABLE).count()
        == spark.read.parquet(f"{landing}/lineitem").count()
    )


def test_repeated_backfill_shuffles_only_digests(
    spark, awkward, warehouse, monkeypatch
):
    archived_dfs = {"orders": Source(awkward).read(spark, "orders")}
    plans = []
    original_stage = intake.stage
    list(intake.backfill(warehouse, "copy", archived_dfs, 2))
    monkeypatch.setattr(
        intake,
        "stage",
        lambda df: plans.append(physical_plan(df, "formatted")) or original_stage(df),
    )
    list(intake.backfill(warehouse, "copy", archived_dfs, 2))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert "_digest" in shuffle_input and "o_" not in shuffle_input
