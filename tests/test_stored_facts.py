import re
from pathlib import Path

import pytest

from orderlake.definitions import get_sql_definition
from orderlake.jobs import stored_facts
from orderlake.jobs.stored_facts import (
    Facts,
    register_fact_tables,
    fct_order_fulfilment,
    build_order_fulfilment,
)
from orderlake.plans.model import Model
from orderlake.sources import bucketed
from orderlake.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    physical_plan,
    crash_after_call,
)


def test_another_session_joins_stored_facts_without_shuffle_or_rewrite(
    spark, spark_at_scale, awkward, warehouse
):
    fct_order_fulfilment(spark, awkward, warehouse.root, "forgotten")
    files = set(Path(warehouse.root).glob("data/bucketed_*/*/*"))
    spark.sql("DROP DATABASE forgotten CASCADE")
    facts = register_fact_tables(Warehouse(spark_at_scale, warehouse.root), "later")
    model = Model(spark, awkward)
    assert_rows(spark_at_scale.table("later.fct_orders"), model.fct_orders)
    assert_rows(spark_at_scale.table("later.fct_lineitem"), model.fct_lineitem)
    assert "Exchange" not in physical_plan(build_order_fulfilment(*facts))

    mart_df = stored_facts.outreach_from_stored_facts(
        spark_at_scale, awkward, warehouse.root, "later"
    )
    assert not re.search(
        r"Exchange hashpartitioning\(\w*order_key", physical_plan(mart_df)
    )
    assert_rows(mart_df, model.outreach_mart)
    fulfilment_df = stored_facts.fulfilment_from_stored_facts(
        spark_at_scale, warehouse.root, "later"
    )
    assert_matches_sql(fulfilment_df, get_sql_definition(fct_order_fulfilment), awkward)
    assert files and files == set(Path(warehouse.root).glob("data/bucketed_*/*/*"))


def test_both_fact_tables_are_replaced_atomically(
    spark, source_of, warehouse, monkeypatch
):
    old_source, new_source = (
        source_of(src_orders=[(key,)], src_lineitem=[(key,)]) for key in (1, 2)
    )
    fct_order_fulfilment(spark, old_source, warehouse.root)
    old_facts = register_fact_tables(warehouse)
    crash_after_call(
        monkeypatch,
        bucketed,
        "write_bucketed",
        lambda *args, **_: args[2] == "fct_lineitem",
    )
    with pytest.raises(SimulatedCrash):
        fct_order_fulfilment(spark, new_source, warehouse.root)
    monkeypatch.undo()
    assert [fact.first().order_key for fact in register_fact_tables(warehouse)] == [
        1,
        1,
    ]
    assert_rows(
        fct_order_fulfilment(spark, new_source, warehouse.root).select(
            "order_key", "line_count"
        ),
        [(2, 1)],
    )
    assert [
        fact.first().order_key
        for fact in (*old_facts, *register_fact_tables(warehouse))
    ] == [1, 1, 2, 2]


def test_unrelated_table_with_same_name_is_not_overwritten(
    spark, empty, warehouse, tmp_path
):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable(f"taken.{Facts._fields[0]}")
    with pytest.raises(bucketed.TableNameConflict):
        fct_order_fulfilment(spark, empty, warehouse.root, "taken")
    assert spark.table("taken.fct_orders").count() == 3


@pytest.mark.parametrize("size, buckets", [(0, 8), (10**12, 4096), (10**14, 65_536)])
def test_bucket_count_scales_with_input_size(spark, monkeypatch, size, buckets):
    monkeypatch.setattr(bucketed, "input_bytes", lambda _: size)
    assert bucketed.bucket_count(spark.range(1)) == buckets
