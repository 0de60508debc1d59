from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from orderlake.operators.columns import (
    ColumnError,
    conform_to_schema,
    rename_columns,
    select_as,
    strip_prefix,
)
from tests.support import assert_rows, make_df


@pytest.fixture
def table(spark):
    return make_df(spark, "x_a int, y_b int, `z_c.d` int", [(1, 2, 3)])


def test_strip_prefix_removes_first_two_characters(table):
    assert strip_prefix(table).columns == ["a", "b", "c.d"]
    assert strip_prefix(table, keep=["x_a"]).columns == ["x_a", "b", "c.d"]


def test_rename_columns_swaps_names(table):
    assert rename_columns(table, {"x_a": "y_b", "y_b": "x_a"}).first().asDict() == {
        "y_b": 1,
        "x_a": 2,
        "z_c.d": 3,
    }


def test_rename_columns_rejects_missing_column_unless_missing_ok(table):
    with pytest.raises(ColumnError, match="absent"):
        rename_columns(table, {"absent": "new"})
    assert (
        rename_columns(table, {"absent": "new"}, missing_ok=True).columns
        == table.columns
    )


def test_rename_columns_rejects_case_insensitive_duplicates(table):
    with pytest.raises(ColumnError, match="y_b"):
        rename_columns(table, {"x_a": "Y_B"})


def test_select_as_selects_and_aliases_columns(table):
    assert select_as(table, "y_b", last="z_c.d").first().asDict() == {
        "y_b": 2,
        "last": 3,
    }


def test_conform_to_schema_rounds_decimal_representation_and_uses_utc_dates(
    spark_at_scale,
):
    midnight = datetime(2024, 1, 1, tzinfo=timezone.utc)
    prices = {
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        1e13: None,
        float("nan"): None,
        float("inf"): None,
    }
    raw_df = make_df(
        spark_at_scale,
        "price double, day timestamp, extra int",
        [(price, midnight) for price in prices],
    )
    conformed_df = conform_to_schema(
        raw_df, StructType.fromDDL("day date, price decimal(15,2), clerk string")
    )
    assert_rows(
        conformed_df, [(date(2024, 1, 1), price, None) for price in prices.values()]
    )
