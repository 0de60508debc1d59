"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from orderlake.changes import timeline
from orderlake.history import monitoring
from orderlake.jobs import layers
from orderlake.marts import loyalty, products, rollups
from orderlake.operators import joins
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.ordered import as_of_join
from orderlake.plans import gold
from orderlake.plans.model import Model
from orderlake.profiling import approximate, exact
from orderlake.quality import audit, inputs, reconcile
from orderlake.sources.catalog import Source
from orderlake.sources.warehouse import Warehouse
from tests.support import assert_rows, physical_plan


def scanned_columns(df):
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    ]


def test_mart_scans_each_fact_table_once_with_column_pruning(spark, sample):
    scans = scanned_columns(Model(spark, sample).outreach_mart)
    assert [scan for scan in scans if scan[0].startswith(("o_", "l_"))] == [
        ["o_orderkey", "o_custkey", "o_totalprice"],
        ["l_orderkey", "l_linenumber"],
    ]


@pytest.mark.parametrize(
    "job",
    [
        audit.validate_outreach,
        reconcile.outreach_definition_diff,
        reconcile.drift_by_segment,
        rollups.outreach_by_geography,
    ],
)
def test_comparisons_and_rollups_scan_line_items_once(spark, sample, job):
    assert (
        sum(scan[0] == "l_orderkey" for scan in scanned_columns(job(spark, sample)))
        == 1
    )


def test_full_line_item_rows_are_shuffled_once_for_three_large_dimensions(
    spark_at_scale, sample
):
    model = Model(spark_at_scale, sample)
    wide_df = gold.wide_lineitem_enriched(
        model.fct_lineitem, *map(model.bronze, ("part", "supplier", "partsupp"))
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", physical_plan(wide_df, "formatted")
    )
    assert (
        len(shuffle_inputs) > 3
        and sum("shipinstruct" in columns for columns in shuffle_inputs) == 1
    )


def test_facts_bucketed_by_order_key_are_aggregated_and_joined_without_shuffle(
    spark_at_scale, tiny
):
    table_names = {"orders": "bucketed_orders", "lineitem": "bucketed_lines"}
    for role, name in table_names.items():
        df = Source(tiny).read(spark_at_scale, role)
        df.write.bucketBy(4, df.columns[0]).saveAsTable(name)
    counted_orders_df = Model(
        spark_at_scale, Source("default", table_names, "catalog")
    ).counted_orders
    assert "Exchange" not in physical_plan(counted_orders_df)
    assert_rows(counted_orders_df, Model(spark_at_scale, tiny).counted_orders)


def test_mart_uses_four_unsalted_shuffles_excluding_dimension_joins(
    spark_at_scale, sample
):
    plan = physical_plan(Model(spark_at_scale, sample).outreach_mart).replace(
        "_right_", ""
    )
    keys = [
        re.findall(r"(\w+)#", shuffle)
        for shuffle in re.findall(r"Exchange hashpartitioning\(.*", plan)
    ]
    mart_shuffle_keys = [
        key for key in keys if key[0] not in ("nationkey", "regionkey")
    ]
    assert sorted(mart_shuffle_keys) == [
        ["customer_key"],
        ["customer_key"],
        ["order_key"],
        ["order_key"],
    ]


def test_as_of_join_without_hot_keys_uses_one_shuffle(spark_at_scale):
    events_df = spark_at_scale.range(5000).selectExpr(
        "id % 1000 AS key", "TIMESTAMP_NTZ '2024-01-01' AS time"
    )
    states_df = spark_at_scale.range(1000).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2023-01-01' AS time", "id AS state"
    )
    assert (
        physical_plan(as_of_join(events_df, states_df, "key", "time", "state")).count(
            "Exchange"
        )
        == 1
    )


def test_orders_are_not_shuffled_when_joined_to_small_dimension(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(Warehouse, "replace", lambda _, name, rows: rows)
    assert "Exchange hashpartitioning" not in physical_plan(
        layers.wide_orders(spark, sample)
    )


def test_hot_key_detection_samples_table_without_statistics(spark, monkeypatch):
    spark.range(1000).selectExpr("id", "id % 2 AS half").write.partitionBy(
        "half"
    ).saveAsTable("without_statistics")
    monkeypatch.setattr(joins, "_SAMPLE_ROWS", 100)
    assert joins.sample_fraction(spark.table("without_statistics")) == 0.1


def test_filters_are_pushed_down_to_scan(spark_at_scale, sample):
    assert "EqualTo(run_id,2018-01-01-00-00)" in physical_plan(
        monitoring.run_history_by_id(spark_at_scale, sample)
    )
    batch_df = spark_at_scale.range(5, 9).toDF("feed_id")
    pruned_df = prune_to_batch_keys(
        Model(spark_at_scale, sample).bronze("order_feed"), batch_df, "feed_id"
    )
    assert "GreaterThanOrEqual(feed_id,5), LessThanOrEqual(feed_id,8)" in physical_plan(
        pruned_df
    )


@pytest.mark.parametrize(
    "job",
    [
        inputs.flag_duplicates,
        inputs.check_foreign_keys,
        monitoring.run_history_drift,
        timeline.orders_customer_as_of,
        loyalty.customer_rfm_scores,
        products.customer_top_products,
        products.products_bought_together,
        exact.profile_columns,
        approximate.approx_active_customers,
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_forced_data_broadcasts(
    spark_at_scale, tiny, job
):
    plan = physical_plan(job(spark_at_scale, tiny))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert all("_hot_hash" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_duplicates_are_flagged_without_a_window(spark, tiny):
    assert "Window" not in physical_plan(inputs.flag_duplicates(spark, tiny))
