from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from orderlake.functions import metrics_json, numbers, text, times
from tests.support import make_df


def assert_maps(spark, schema, expression, cases):
    """Assert that the expression returns the expected value for each ``(*inputs, expected)`` case."""
    rows = (
        make_df(spark, schema, [case[:-1] for case in cases])
        .select(expression)
        .collect()
    )
    assert [row[0] for row in rows] == [case[-1] for case in cases]


def test_percentage_difference_is_symmetric_and_handles_zeros(spark):
    cases = [
        (0, 0, 0.0),
        (100, 100, 0.0),
        (0, 7, 100.0),
        (105, 100, 4.878048780487805),
        (41, 39, 5.0),
        (1, 1000, 199.60039960039958),
        (-10, -20, 66.66666666666666),
        (5, -5, None),
        (None, 1, None),
        (None, 0, None),
    ]
    cases += [(b, a, expected) for a, b, expected in cases]
    assert_maps(
        spark,
        "a long, b long",
        numbers.percentage_difference(col("a"), col("b")),
        cases,
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_truncate_to_long_rounds_toward_zero_without_overflow(request, session):
    cases = [("1234.99", 1234), ("-1.9", -1), ("1e3", 1000), (str(-(2**63)), -(2**63))]
    cases += [
        (invalid, None) for invalid in (str(2**63), "NaN", "Infinity", "many", None)
    ]
    assert_maps(
        request.getfixturevalue(session),
        "a string",
        numbers.truncate_to_long(col("a")),
        cases,
    )


def test_decimal_mean_is_rounded_only_once(spark):
    mean = numbers.mean_of_total(col("total"), col("count"), DecimalType(25, 2))
    assert_maps(
        spark,
        "total decimal(25,2), count long",
        mean,
        [(Decimal("0.30"), 3, 0.1), (None, 0, None)],
    )


def test_differs_tolerates_rounding_and_is_null_safe(spark):
    cases = [
        (1.0, 1.0000001, False),
        (1.0, 1.00001, True),
        (None, None, False),
        (None, 0.0, True),
    ]
    assert_maps(spark, "a double, b double", numbers.differs(col("a"), col("b")), cases)


def test_run_ids_drop_seconds_and_use_utc():
    assert times.make_run_id(datetime(2024, 7, 1, 16, 5, 59)) == "2024-07-01-16-05"
    assert (
        times.make_run_id(
            datetime(2024, 7, 1, 1, 0, tzinfo=timezone(timedelta(hours=2)))
        )
        == "2024-06-30-23-00"
    )


def test_parse_run_id_handles_dst_gap_and_rejects_invalid_ids(spark_at_scale):
    cases = [("2024-03-10-02-30", "2024-03-10-02-30")]
    cases += [
        (bad, None)
        for bad in (
            "2023-02-29-00-00",
            "2024-1-01-00-00",
            "2024-01-01-24-00",
            "2024-01-01-00-00\n",
            "",
        )
    ]
    assert_maps(
        spark_at_scale,
        "id string",
        times.format_run_id(times.parse_run_id(col("id"))),
        cases,
    )


def test_floor_to_seconds_is_consistent_before_and_after_epoch(spark_at_scale):
    cases = [
        (datetime(2024, 3, 10, 11, 59, 59, 999999), datetime(2024, 3, 10)),
        (datetime(2024, 3, 10, 12), datetime(2024, 3, 10, 12)),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1969, 12, 31, 12)),
    ]
    assert_maps(
        spark_at_scale,
        "t timestamp_ntz",
        times.floor_to_seconds(col("t"), 12 * 3600),
        cases,
    )


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            IntegerType(),
            {"007": 7, "-0": 0, "0" * 50 + "1": 1},
            ["+1", " 1", "1\n", "1.0", "2147483648", "２"],
        ),
        (
            DecimalType(15, 2),
            {"1.5": Decimal("1.50"), "-3": Decimal("-3.00")},
            ["1.", ".5", "1.234", "1e2", "1" * 14],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09T", "0000-01-01"],
        ),
        (StringType(), {" ": " ", "NULL": "NULL"}, []),
    ],
)
def test_strict_parsing(spark, data_type, accepted, refused):
    cases = [*accepted.items(), *[(field, None) for field in ["", None, *refused]]]
    assert_maps(
        spark, "field string", text.parse_strictly(col("field"), data_type), cases
    )


def test_strict_parsing_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        text.parse_strictly(col("field"), BooleanType())


def test_metrics_from_json_extracts_only_top_level_numbers_from_valid_objects(spark):
    cases = [
        ("{}", {}),
        (
            '{"a": -1e999, "b": "1e999", "c": "Infinity"}',
            {"a": float("-inf"), "b": float("inf")},
        ),
        (
            r'{"a": "\"Infinity\"", "b": "\u0022-Infinity\u0022", "c\\": 1e999}',
            {"c\\": float("inf")},
        ),
        ('{"a": 1, "A": "2.5", "": -1e2}', {"a": 1.0, "A": 2.5, "": -100.0}),
        ('{"a": 1, "a": 2, "b": 3, "b": null}', {"a": 2.0}),
        (
            '{"a": true, "b": [1], "c": {"d": 1}, "e": "1 ", "f": "NaN", "g": "01", "h": "1d"}',
            {},
        ),
    ]
    # Synthetic corrupt payloads.
    corrupt_payloads = [
        None,
        "",
        "null",
        "1",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1}]',
        '{"a": 1},{}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    cases += [(payload, None) for payload in corrupt_payloads]
    assert_maps(
        spark, "payload string", metrics_json.metrics_from_json(col("payload")), cases
    )


def test_metrics_json_round_trip_is_lossless(spark):
    cases = [
        (0.1 + 0.2, 2**52 + 1, {"a": 0.1 + 0.2, "b": 2.0**52 + 1}),
        (None, -3, {"b": -3.0}),
    ]
    assert_maps(
        spark,
        "a double, b long",
        metrics_json.metrics_from_json(metrics_json.metrics_to_json("a", "b")),
        cases,
    )
