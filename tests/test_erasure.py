"""Test that erasure makes the erased values unrecoverable and leaves all other data unchanged."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderlake.definitions import get_sql_definition
from orderlake.jobs import erasure
from orderlake.jobs.erasure import (
    PERSONAL_FIELDS,
    KEY_RING,
    read_decrypted,
    sealed_table,
)
from orderlake.plans.model import Model
from orderlake.sources.sealing import KeyRing, InvalidMasterKey, generate_master_key
from orderlake.sources.warehouse import Transaction, Snapshot
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    crash_after_call,
)

PEOPLE = KeyRing("secrets", "person")
# Synthetic names for testing.
NAMES = [(1, "Ada"), (1, "Ada"), (2, "Bø \n"), (3, ""), (4, None), (None, "nobody")]


@pytest.fixture
def key_files(tmp_path):
    files = [tmp_path / "old.key", tmp_path / "new.key"]
    for file in files:
        file.write_bytes(generate_master_key())
    return files


@pytest.fixture
def first_key(spark, warehouse):
    """Write `NAMES` to the warehouse with the name column encrypted, and return the master key."""
    master_key = generate_master_key()
    df = make_df(spark, "person long, name string", NAMES)
    with warehouse.change() as txn:
        PEOPLE.issue(txn, master_key, df)
        txn.replace("names", PEOPLE.seal(txn, master_key, df, ["name"]))
    return master_key


def names(warehouse, master_key):
    return PEOPLE.unseal(
        warehouse.snapshot(), master_key, warehouse.read("names"), ["name"]
    )


def erase(warehouse, master_key, new_master_key, *person_ids):
    with warehouse.change() as txn:
        PEOPLE.erase(
            txn,
            master_key,
            new_master_key,
            make_df(warehouse.spark, "person long", zip(person_ids)),
        )


def test_erasure_removes_only_deleted_customers_pii_and_is_idempotent(
    spark, tiny, warehouse, key_files
):
    model = Model(spark, tiny)
    deleted_customer_keys = [
        key
        for (key,) in erasure.get_deleted_customer_keys(
            model.bronze("customer_feed")
        ).collect()
    ]
    report = erasure.erase_customers(spark, tiny, warehouse.root, *key_files)
    assert report.agg(F.sum("erased_values")).first()[0] > 0

    erased_snapshot = warehouse.snapshot()
    plaintext_dfs = [
        *map(model.bronze, ("customer", "customer_feed")),
        model.dim_customer,
        model.wide_orders,
    ]
    for (dataset, fields), df in zip(
        PERSONAL_FIELDS.items(), [*plaintext_dfs, model.outreach_mart], strict=True
    ):
        decrypted_df = read_decrypted(
            erased_snapshot, dataset, key_files[1].read_bytes()
        )
        redacted_columns = {
            name: when(~col("customer_key").isin(deleted_customer_keys), col(name))
            for name in fields.values()
        }
        assert decrypted_df.dtypes == df.dtypes
        assert_rows(decrypted_df, df.withColumns(redacted_columns))

    rerun_report = erasure.erase_customers(spark, tiny, warehouse.root, *key_files)
    assert_rows(rerun_report, report.withColumn("erased_values", lit(0)))
    assert warehouse.snapshot().entries == erased_snapshot.entries


def test_erased_pii_is_unrecoverable_from_files_old_versions_and_reloads(
    spark, source_of, warehouse, key_files
):
    # Synthetic customers whose PII values all contain one marker word, so leaks are easy to search for.
    customers = [
        (
            key,
            f"private {key}",
            "private lane",
            0,
            "private line",
            5,
            "FLEET",
            "private",
        )
        for key in (1, 2)
    ]
    source = source_of(
        src_customer=customers, src_orders=[(10, 1, "F", 3), (20, 2, "F", 4)]
    )
    erasure.erase_customers(spark, source, warehouse.root, *key_files, customers="1,99")
    old_version_df = warehouse.read(sealed_table("wide_orders"))
    mart = erasure.store_sealed_layers(spark, source, warehouse.root, key_files[1])
    assert_rows(
        mart.select("customer_key", "customer_name", "max_order_value"),
        [(1, None, 3), (2, "private 2", 4)],
    )

    decrypted_df = KEY_RING.unseal(
        warehouse.snapshot(), key_files[1].read_bytes(), old_version_df, ["name"]
    )
    assert_rows(
        decrypted_df.select("order_key", "name"), [(10, None), (20, "private 2")]
    )
    files = list(Path(warehouse.root).rglob("*.parquet"))
    assert files and not any(
        "private" in str(pq.read_table(file).to_pylist()) for file in files
    )
    with pytest.raises(InvalidMasterKey):
        erasure.sealed_dataset(spark, warehouse.root, "dim_customer", key_files[0])


def test_report_reads_each_dataset_once_and_counts_edge_case_rows(
    spark_at_scale, source_of, monkeypatch
):
    # Synthetic customers with duplicate and null keys, null and empty fields, and a change feed skewed to one key.
    customers = [
        (key, name, "a lane", 0, None, 5, "FLEET", name) for key, name in NAMES
    ]
    noon = datetime(2024, 1, 1, 12)
    feed = [(feed_id, "U", noon, noon, 2, f"name {feed_id}") for feed_id in range(30)]
    feed += [(31, "D", noon, noon, 1, "Ada")] * 2 + [
        (32, "D", noon, noon, 4),
        (33, "D", noon, noon, 99),
    ]
    orders = [
        (order_key, customer_key, "F", 3)
        for order_key, customer_key in enumerate([2, 2, 3, 4, 99, None])
    ]
    source = source_of(src_customer=customers, customer_feed=feed, src_orders=orders)
    read_spy = create_autospec(Snapshot.read, side_effect=Snapshot.read)
    monkeypatch.setattr(Snapshot, "read", read_spy)

    report = erasure.erase_customers(spark_at_scale, source)
    assert_matches_sql(report, get_sql_definition(erasure.erase_customers), source)
    tables_read = [
        call.args[1]
        for call in read_spy.call_args_list
        if call.args[1] != KEY_RING.name
    ]
    load_reads = tables_read[: len(PERSONAL_FIELDS)]
    report_reads = tables_read[len(PERSONAL_FIELDS) :]
    assert (
        sorted(load_reads)
        == sorted(report_reads)
        == sorted(map(sealed_table, PERSONAL_FIELDS))
    )


def test_interrupted_erasure_loses_no_data_and_can_be_retried(
    warehouse, first_key, monkeypatch
):
    second_key = generate_master_key()
    crash_after_call(monkeypatch, Transaction, "replace", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        erase(warehouse, first_key, second_key, 1)
    monkeypatch.undo()
    assert_rows(names(warehouse, first_key), NAMES)
    erase(warehouse, first_key, second_key, 1, 1, None)
    assert_rows(
        names(warehouse, second_key),
        [(key, None if key in (1, None) else name) for key, name in NAMES],
    )
    assert_rows(PEOPLE.erased(warehouse.snapshot()), [(1,), (None,)])


def test_key_rotation_rejects_reused_or_invalid_master_keys(warehouse, first_key):
    second_key = generate_master_key()
    erase(warehouse, first_key, second_key)
    for master_keys in [
        (second_key, first_key),
        (second_key, second_key),
        (second_key, b"short"),
        (first_key, bytes(32)),
    ]:
        with pytest.raises(InvalidMasterKey):
            erase(warehouse, *master_keys, 2)
    assert_rows(names(warehouse, second_key), NAMES)


def test_query_plan_does_not_leak_encryption_keys(warehouse, first_key):
    assert not re.search(
        "0x[0-9A-F]{8}", physical_plan(names(warehouse, first_key), "extended")
    )


def test_persistent_warehouse_requires_key_file(spark, tiny, warehouse):
    with pytest.raises(ValueError, match="key_file"):
        erasure.erase_customers(spark, tiny, warehouse.root)
