import csv
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import create_autospec

import pytest
from pyspark.sql.functions import col, floor

from orderlake.sources.csv_files import read_csv, write_csv
from orderlake.sources.files import Folder
from orderlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    stage,
)
from orderlake.sources.warehouse import CommitConflict, MissingTable
from tests.made_up_tables import TEXTS
from tests.support import SimulatedCrash, assert_rows, make_df


def test_transaction_writes_are_invisible_to_readers_until_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("a", spark.range(1))
        txn.replace("b", spark.range(2))
        assert txn.read("b").count() == 2
        with pytest.raises(MissingTable):
            warehouse.read("a")
    assert warehouse.snapshot().tables() == ["a", "b"]


def test_failed_transaction_preserves_previous_version(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(SimulatedCrash), warehouse.change() as txn:
        txn.replace("a", spark.range(5))
        txn.set_note("batch", 1)
        raise SimulatedCrash
    assert warehouse.read("a").count() == 1
    assert warehouse.snapshot().note("batch") is None


def test_overwriting_table_from_itself_does_not_affect_existing_readers(
    spark, warehouse
):
    original_df = warehouse.replace("a", spark.range(3))
    warehouse.replace("a", warehouse.read("a").filter("id > 1"))
    assert (original_df.count(), warehouse.read("a").count()) == (3, 1)


def test_concurrent_writes_to_same_table_reject_later_commit(spark, warehouse):
    with pytest.raises(CommitConflict), warehouse.change() as txn:
        txn.replace("a", spark.range(1))
        warehouse.replace("a", spark.range(2))
    with warehouse.change() as txn:
        txn.replace("b", spark.range(1))
        warehouse.replace("c", spark.range(1))
    assert warehouse.read("a").count() == 2
    assert warehouse.snapshot().tables() == ["a", "b", "c"]


def test_append_returns_only_new_rows_and_enforces_schema(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("a", spark.range(2))
        assert_rows(txn.append("a", spark.range(5, 6)), [(5,)])
        with pytest.raises(ValueError):
            txn.append("a", spark.range(1).toDF("other"))
    assert_rows(warehouse.read("a"), [(0,), (1,), (5,)])


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    partition_expr = floor(col("id") / 10)
    warehouse.replace("a", spark.range(30), partition_expr)
    original_folders = warehouse.snapshot().partitions("a")["0"]
    with warehouse.change() as txn:
        with pytest.raises(ValueError, match="outside"):
            txn.replace_partitions("a", spark.range(5), partition_expr, ["1"])
        txn.replace_partitions("a", spark.range(15, 16), partition_expr, ["1", "2"])
    assert warehouse.snapshot().partitions("a")["0"] == original_folders
    assert_rows(warehouse.read("a"), [(key,) for key in [*range(10), 15]])


def test_compaction_rewrites_appended_table_into_one_folder(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("partitioned", spark.range(20), col("id") % 2)
        txn.append("appended", spark.range(2, 50_000))
        for _ in range(3):
            txn.append("appended", spark.range(2))
    original_snapshot = warehouse.snapshot()
    assert warehouse.compact(max_folders=4) == []
    assert warehouse.compact() == ["appended"]
    assert [
        len(folders) for folders in warehouse.snapshot().partitions("appended").values()
    ] == [1]
    assert warehouse.compact() == []
    for snapshot in (original_snapshot, warehouse.snapshot()):
        assert_rows(
            snapshot.read("appended"),
            [(key,) for key in [0, 1] * 3 + list(range(2, 50_000))],
        )


def test_write_text_once_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text_once("note.txt", "första")
    with pytest.raises(FileExistsError):
        folder.write_text_once("note.txt", "second")
    assert folder.read_text("note.txt") == "första"


def test_commits_are_listed_only_when_version_hint_is_invalid(
    spark, warehouse, monkeypatch
):
    for number in range(3):
        with warehouse.change() as txn:
            txn.set_note("number", number)
    listing_spy = create_autospec(Folder.last_name, side_effect=Folder.last_name)
    monkeypatch.setattr(Folder, "last_name", listing_spy)
    for hint, expected_calls in [("3", 0), ("1", 0), ("", 1), ("9", 2)]:
        Folder(spark, f"{warehouse.root}/commits").write_text("recent-version", hint)
        assert (warehouse.snapshot().note("number"), listing_spy.call_count) == (
            2,
            expected_calls,
        )


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING)
    assert files and all(
        Folder(spark, file).uri().startswith(Folder(spark, shared_path).uri())
        for file in files
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "stage"
        )


def test_csv_round_trips_arbitrary_text_with_spark_and_python_readers(spark, tmp_path):
    rows = [
        (number, text, text)
        for number, text in enumerate([*TEXTS, "nul\0inside", "\r", "\r\n"])
    ]
    df = make_df(spark, "number int, middle string, last string", rows).coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)
    with next((tmp_path / "out").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        header, *records = csv.reader(file)
    assert header == df.columns
    assert_rows(
        records, [(str(number), text or "", text or "") for number, text, _ in rows]
    )
