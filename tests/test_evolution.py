from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from orderlake.jobs.evolving import EvolvingBronze, load_evolving_bronze
from orderlake.sources.evolution import is_lossless_supertype
from orderlake.sources.warehouse import Transaction
from tests.support import (
    SimulatedCrash,
    assert_rows,
    make_df,
    nth_call,
    crash_after_call,
)

BRONZE = EvolvingBronze("customer")


@pytest.fixture
def deliver(spark, tmp_path):
    def write_delivery(subdir, schema, *rows):
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing/customer/{subdir}"
        )

    return write_delivery


@pytest.fixture
def load(spark, tmp_path, warehouse):
    return lambda: load_evolving_bronze(
        spark, f"{tmp_path}/landing", warehouse.root, "customer"
    )


@pytest.mark.parametrize(
    "narrow, wide",
    [
        ("int", "bigint"),
        ("int", "double"),
        ("smallint", "float"),
        ("float", "double"),
        ("bigint", "decimal(19,0)"),
        ("decimal(18,0)", "bigint"),
        ("decimal(15,2)", "decimal(17,4)"),
        ("date", "timestamp_ntz"),
    ],
)
def test_wider_type_is_lossless_supertype(spark, narrow, wide):
    narrow, wide = map(DataType.fromDDL, (narrow, wide))
    assert (
        is_lossless_supertype(wide, narrow)
        and is_lossless_supertype(narrow, narrow)
        and not is_lossless_supertype(narrow, wide)
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ("bigint", "double"),
        ("int", "float"),
        ("decimal(3,1)", "double"),
        ("decimal(15,2)", "decimal(16,4)"),
        ("bigint", "decimal(20,2)"),
        ("int", "string"),
        ("timestamp", "timestamp_ntz"),
        ("struct<a: int>", "array<int>"),
    ],
)
def test_incompatible_types_do_not_widen_in_either_direction(spark, one, other):
    one, other = map(DataType.fromDDL, (one, other))
    assert not is_lossless_supertype(one, other) and not is_lossless_supertype(
        other, one
    )


def test_adds_drops_and_widens_columns_without_rewriting_existing_files(
    warehouse, deliver, load
):
    deliver(
        "a",
        "c_custkey int, c_acctbal decimal(5,2), c_name string",
        (1, Decimal("-999.99"), "Ada"),
    )
    load()
    initial_files = set(BRONZE.read(warehouse.snapshot()).inputFiles())
    deliver(
        "b",
        "c_fax string, c_ACCTBAL decimal(20,4), c_custkey long",
        ("none", Decimal("0.0001"), 2**62),
    )
    deliver(
        "c",
        "c_custkey long, c_acctbal double, c_name string, c_fax string, c_age int",
        (3, 0.1, "Cy", None, 7),
    )
    deliver(
        "d",
        "c_custkey short, c_acctbal int, c_name string, c_fax string",
        (4, 5, "Di", None),
    )
    assert_rows(
        load().filter("delivery > 1"),
        [
            (2, "loaded", 1, "customer_key", "widened", "int", "bigint"),
            (2, "loaded", 1, "acctbal", "widened", "decimal(5,2)", "decimal(20,4)"),
            (2, "loaded", 1, "name", "dropped", "string", None),
            (2, "loaded", 1, "fax", "added", None, "string"),
            (3, "quarantined", 1, "acctbal", "refused", "decimal(20,4)", "double"),
            (3, "quarantined", 1, "age", "added", None, "int"),
            (4, "loaded", 1, None, None, None, None),
        ],
    )
    bronze_df, (quarantined_df,) = BRONZE.read(warehouse.snapshot()), BRONZE.quarantine(
        warehouse.snapshot()
    )
    assert_rows(
        bronze_df,
        [
            (1, 1, Decimal("-999.99"), "Ada", None),
            (2, 2**62, Decimal("0.0001"), None, "none"),
            (4, 4, 5, "Di", None),
        ],
    )
    assert_rows(quarantined_df, [(3, 3, 0.1, "Cy", None, 7)])
    assert initial_files < set(bronze_df.inputFiles())


def test_nested_fields_evolve_like_top_level_columns(warehouse, deliver, load):
    def make_nested_schema(site_fields, phone_fields, limit_types):
        return f"c_custkey long, c_site struct<{site_fields}>, c_phones array<struct<{phone_fields}>>, c_limits map<{limit_types}>"

    initial_schema = make_nested_schema(
        "zip: int, floor: int", "line: int", "string, int"
    )
    deliver("a", initial_schema, (1, (10, 2), [(3,), None], [("day", 4)]), (2,))
    load()
    initial_files = set(BRONZE.read(warehouse.snapshot()).inputFiles())
    evolved_schema = make_nested_schema(
        "FLOOR: int, `a.b`: string, zip: long", "fax: boolean", "string, long"
    )
    deliver("b", evolved_schema, (3, (5, "x", 2**40), [(True,)], [("week", 2**41)]))
    deliver(
        "c",
        make_nested_schema(
            "zip: string, floor: int, `a.b`: string",
            "line: int, fax: boolean",
            "string, int",
        ),
        (4,),
    )
    assert_rows(
        load().filter("delivery > 1").drop("row_count"),
        [
            (2, "loaded", "site.zip", "widened", "int", "bigint"),
            (2, "loaded", "site.a.b", "added", None, "string"),
            (2, "loaded", "phones.element.line", "dropped", "int", None),
            (2, "loaded", "phones.element.fax", "added", None, "boolean"),
            (2, "loaded", "limits.value", "widened", "int", "bigint"),
            (3, "quarantined", "site.zip", "refused", "bigint", "string"),
        ],
    )
    expected = [
        (1, 1, (10, 2, None), [(3, None), None], {"day": 4}),
        (1, 2, None, None, None),
        (2, 3, (2**40, 5, "x"), [(None, True)], {"week": 2**41}),
    ]
    assert sorted(BRONZE.read(warehouse.snapshot()).collect()) == expected
    assert initial_files < set(BRONZE.read(warehouse.snapshot()).inputFiles())

    deliver("d", "c_custkey long, c_site struct<floor: double>", (5, (0.5,)))
    load()
    assert sorted(BRONZE.read(warehouse.snapshot()).collect()) == [
        *expected,
        (4, 5, (None, 0.5, None), None, None),
    ]


def test_files_with_incompatible_schema_or_missing_key_are_quarantined_separately(
    warehouse, deliver, load
):
    deliver("", "c_custkey long, c_since date", (2**63 - 1, date(2024, 3, 10)))
    load()
    deliver(
        "",
        "c_custkey decimal(19,0), c_since timestamp_ntz",
        (Decimal(10**19 - 1), datetime(2024, 3, 10, 2, 30)),
    )
    deliver("", "c_custkey string", ("three",))
    deliver("stray", "o_orderkey long", (4,))
    load()
    bronze_df = BRONZE.read(warehouse.snapshot()).select("customer_key", "since")
    assert set(bronze_df.collect()) == {
        (2**63 - 1, datetime(2024, 3, 10)),
        (10**19 - 1, datetime(2024, 3, 10, 2, 30)),
    }
    assert [
        quarantined_df.first()[1]
        for quarantined_df in BRONZE.quarantine(warehouse.snapshot())
    ] == ["three", 4]


def test_load_resumes_after_crash_and_is_idempotent(
    warehouse, deliver, load, monkeypatch
):
    for key, schema in enumerate(
        ["c_custkey int", "c_custkey long", "c_custkey long"], 1
    ):
        deliver(f"day-{key}", schema, (key,))
    is_second_call = nth_call(2)
    crash_after_call(
        monkeypatch,
        Transaction,
        "append",
        lambda _, name, *__, **___: name == BRONZE.table and is_second_call(),
    )
    with pytest.raises(SimulatedCrash):
        load()
    monkeypatch.undo()
    assert BRONZE.read(warehouse.snapshot()).dtypes[1] == ("customer_key", "int")
    load()
    committed_entries = warehouse.snapshot().entries
    load()
    assert warehouse.snapshot().entries == committed_entries
    assert_rows(BRONZE.read(warehouse.snapshot()), [(1, 1), (2, 2), (3, 3)])
