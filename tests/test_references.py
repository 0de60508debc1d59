"""Test that the reference index finds a customer's orders without scanning unrelated range partitions."""

from datetime import datetime
from unittest.mock import create_autospec

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from orderlake.changes import upserts
from orderlake.changes.references import ReferenceIndex
from orderlake.changes.tables import KeyedTable
from orderlake.definitions import get_sql_definition
from orderlake.sources.warehouse import Snapshot, Warehouse
from tests.support import assert_matches_sql, make_df

TABLE = KeyedTable("things", "key")
OWNER_INDEX = ReferenceIndex(TABLE, KeyedTable("things_by_owner", "owner"))
CHANGES_SCHEMA = (
    "feed_id long, change_type string, changed_at timestamp_ntz, key long, owner long"
)


def at(hour):
    return datetime(2024, 7, 1, hour)


def test_index_finds_all_rows_after_inserts_partition_splits_and_owner_changes(
    spark_at_scale, tmp_path
):
    spark, owners = spark_at_scale, {
        key: [0, None, key][key % 3] for key in range(0, 4000, 100)
    }
    batches = [
        {key: [0, 1, None][key % 3] for key in range(1, 1500, 10)},
        {
            **dict.fromkeys(range(20, 140), 0),
            -(2**63): 1,
            2**63 - 1: 2,
            3900: 2,
            200: None,
        },
    ]
    with Warehouse(spark, str(tmp_path)).change() as txn:
        TABLE.load(txn, make_df(spark, "key long, owner long", owners.items()))
        OWNER_INDEX.load(txn)
        assert not OWNER_INDEX.index.exists(txn)
        for hour, batch in enumerate(batches):
            changes_df = make_df(
                spark,
                CHANGES_SCHEMA,
                [(1, "U", at(hour), *change) for change in batch.items()],
            )
            OWNER_INDEX.add(txn, TABLE.merge(txn, changes_df))
            owners |= batch
    for owner in (0, 1, 2, 3800):
        candidates = OWNER_INDEX.read_around(
            txn, make_df(spark, "owner long", [(owner,)])
        ).collect()
        assert {row.key for row in candidates if row.owner == owner} == {
            key for key in owners if owners[key] == owner
        }
    assert len(candidates) < len(owners) / 4
    assert OWNER_INDEX.read_around(
        txn, make_df(spark, "owner long", [(None,), (77,)])
    ).isEmpty()
    assert OWNER_INDEX.index.read(txn).agg(F.max(size("spans"))).first()[0] <= len(
        txn.partitions(TABLE.name)
    )

    index_partitions = txn.partitions(OWNER_INDEX.index.name)
    OWNER_INDEX.add(txn, changes_df)
    assert txn.partitions(OWNER_INDEX.index.name) == index_partitions


def test_customer_change_reads_and_rewrites_only_affected_order_partitions(
    spark_at_scale, source_of, tmp_path, monkeypatch
):
    job = upserts.wide_orders_upsert
    table_name = upserts.WIDE_ORDERS.name
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    tables = {
        "src_orders": [(key, 1 if key == 3 else 2) for key in range(300)],
        "src_customer": [(1, "Ada"), (2, "Bo")],
        "order_feed": [(1, "U", at(1), at(1), 290, 1)],
    }
    job(spark_at_scale, source_of(**tables), warehouse.root)
    old_partitions = warehouse.snapshot().partitions(table_name)
    read_spy = create_autospec(Snapshot.read, side_effect=Snapshot.read)
    monkeypatch.setattr(Snapshot, "read", read_spy)
    source = source_of(**tables, customer_feed=[(1, "U", at(2), at(2), 1, "Ada & Co")])
    result_df = job(spark_at_scale, source, warehouse.root)
    *batch_reads, _ = [
        call.args[2:] for call in read_spy.call_args_list if call.args[1] == table_name
    ]

    affected_labels = {min(old_partitions, key=int), max(old_partitions, key=int)}
    assert (
        len(old_partitions) == 6
        and all(batch_reads)
        and {label for (labels,) in batch_reads for label in labels} == affected_labels
    )
    assert {
        label
        for label, current in warehouse.snapshot().partitions(table_name).items()
        if current != old_partitions[label]
    } == affected_labels
    assert_matches_sql(result_df, get_sql_definition(job), source)
