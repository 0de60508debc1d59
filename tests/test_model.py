"""Tests for the bronze, silver and gold datasets, using inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from orderlake.jobs.analyst import customer_outreach_sql
from orderlake.jobs.layers import model_dataset
from orderlake.jobs.outreach import customer_outreach_metrics
from orderlake.operators.columns import ColumnError
from orderlake.plans import bronze, gold, outreach, silver
from orderlake.plans.model import Model
from orderlake.sources import schemas
from orderlake.sources.catalog import Source, narrow_source
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def shop(source_of):
    orders = [
        (10, 1, "100"),
        (11, 1, "301.5"),
        (12, 1, "50"),
        (20, 2, "80"),
        (30, 9, "40"),
        (40, None, "10"),
        (50, 4, None),
    ]
    lines = [(10, 1), (10, 2), (11, 1), (11, None), (30, 1), (40, 1), (50, 1), (99, 1)]
    return source_of(
        src_customer=[(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Di")],
        src_orders=[
            (order, customer, "F", price and Decimal(price))
            for order, customer, price in orders
        ],
        src_lineitem=[(order, None, None, line_number) for order, line_number in lines],
    )


def test_mart_keeps_orders_with_no_lines_or_unknown_customer(spark, shop):
    assert_rows(
        customer_outreach_metrics(spark, shop),
        [
            (1, "Ada", 50, 301.5, 150.5, 1.5),
            (2, "Bo", 80, 80, 80.0, None),
            (4, "Di", None, None, None, 1.0),
            (9, None, 40, 40, 40.0, 1.0),
            (None, None, 10, 10, 10.0, 1.0),
        ],
    )


def test_analyst_query_drops_unmatched_orders_and_keeps_views_registered(spark, shop):
    session = spark.newSession()
    assert_rows(
        customer_outreach_sql(session, shop),
        [(1, "Ada", 100, 301.5, 200.75, 2.0), (4, "Di", None, None, None, 1.0)],
    )
    assert session.sql("SELECT * FROM src_orders").count() == 7


def test_mart_built_from_metrics_matches_model_regardless_of_partitioning(
    spark, awkward
):
    model = Model(spark, awkward)
    metrics_df = outreach.order_metrics(
        model.counted_orders.repartition(7), "customer_key"
    )
    assert set(
        outreach.build_mart_from_metrics(metrics_df, model.dim_customer).collect()
    ) == set(model.outreach_mart.collect())


@pytest.mark.parametrize("price_type", ["decimal(15,2)", "double"])
def test_mean_of_identical_prices_is_exact(spark, price_type):
    orders_df = spark.range(3).selectExpr(f"cast(0.1 AS {price_type}) AS totalprice")
    assert outreach.order_metrics(orders_df).first().avg_order_value == 0.1


def test_dim_customer_has_null_attributes_for_unmatched_keys(spark):
    customers_df = make_df(
        spark,
        "customer_key long, name string, nationkey long",
        [(n, f"c{n}", n) for n in (1, 2, 3, None)],
    )
    nations_df = make_df(
        spark,
        "nationkey long, name string, regionkey long",
        [(1, "Arden", 5), (2, "Brill", 6)],
    )
    dim_df = silver.dim_customer(
        customers_df,
        nations_df,
        make_df(spark, "regionkey long, name string", [(5, "North")]),
    )
    assert dim_df.columns == [
        "customer_key",
        "name",
        "nationkey",
        "nation_name",
        "regionkey",
        "region_name",
    ]
    assert_rows(
        dim_df.drop("customer_key", "nationkey"),
        [
            ("c1", "Arden", 5, "North"),
            ("c2", "Brill", 6, None),
            ("c3", None, None, None),
            ("cNone", None, None, None),
        ],
    )


def test_dim_customer_accepts_suffixed_columns_and_customer_region_key(spark):
    dim_df = silver.dim_customer(
        make_df(
            spark,
            "custkey long, name string, nationkey long, regionkey long",
            [(1, "Ada", 11, 21), (2, "Bo", 12, 22)],
        ),
        make_df(
            spark,
            "nationkey long, name_nation string, comment_nation string",
            [(11, "Arden", "a"), (12, "Brill", "b")],
        ),
        make_df(
            spark,
            "regionkey long, name_region string, comment_region string",
            [(21, "North", "n"), (22, "South", "s")],
        ),
    )
    assert dim_df.columns[4:] == [
        "nation_name",
        "nation_comment",
        "region_name",
        "region_comment",
    ]
    assert_rows(
        dim_df,
        [
            (1, "Ada", 11, 21, "Arden", "a", "North", "n"),
            (2, "Bo", 12, 22, "Brill", "b", "South", "s"),
        ],
    )


def test_model_dataset_looks_up_datasets_by_name(spark, shop):
    assert model_dataset(spark, shop, "bronze_nation").columns == [
        "nationkey",
        "name",
        "regionkey",
        "comment",
    ]
    assert_rows(
        model_dataset(spark, shop, "customer_outreach_metrics"),
        Model(spark, shop).outreach_mart,
    )
    with pytest.raises(ValueError, match="bronze_customer"):
        model_dataset(spark, shop, "customer")


def test_line_items_can_be_enriched_without_partsupp(spark, tiny):
    model = Model(spark, narrow_source(tiny))
    wide_df = gold.wide_lineitem_enriched(
        model.fct_lineitem, model.bronze("part"), model.bronze("supplier")
    )
    assert (
        wide_df.dropna(subset=["part_name", "supplier_name"]).count()
        == model.fct_lineitem.count()
    )


def test_bronze_rejects_table_with_missing_key_column(spark):
    with pytest.raises(ColumnError, match="custkey"):
        bronze.standardize_names(make_df(spark, "o_orderkey long", []), "orders")


def test_declared_schemas_match_stored_tables(spark, tiny):
    declared = {
        "orders": schemas.ORDERS,
        "lineitem": schemas.LINEITEM,
        "order_feed": schemas.ORDER_FEED,
    }
    assert {
        role: Source(tiny).read(spark, role).schema for role in declared
    } == declared


def test_source_supports_custom_formats_table_names_and_catalog(spark, shop, tmp_path):
    customers_df = Source(shop).read(spark, "customer")
    customers_df.write.orc(str(tmp_path / "accounts.orc"))
    customers_df.write.saveAsTable("default.accounts")
    for location, source_format in [(str(tmp_path), "orc"), ("default", "catalog")]:
        assert_rows(
            Source(location, {"customer": "accounts"}, source_format).read(
                spark, "customer"
            ),
            customers_df,
        )
    with pytest.raises(ValueError, match="costumer"):
        Source(shop, {"costumer": "accounts"})
