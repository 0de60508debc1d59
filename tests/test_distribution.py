import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from orderlake.functions.numbers import rounded_mean
from orderlake.jobs import publish
from orderlake.quality.distribution import check_distribution_drift, kolmogorov_smirnov
from orderlake.quality.gate import CheckFailed
from tests.support import assert_rows, make_df


def brute_force(previous, current):
    previous_values, current_values = (
        [value for value in values if value is not None]
        for values in (previous, current)
    )
    if not previous_values or not current_values:
        return None, len(previous_values), len(current_values), None

    def cdf_distance(point):
        cdfs = [
            Fraction(sum(value <= point for value in values), len(values))
            for values in (previous_values, current_values)
        ]
        return abs(cdfs[0] - cdfs[1])

    ks_location = max(sorted({*previous_values, *current_values}), key=cdf_distance)
    return (
        float(cdf_distance(ks_location)),
        len(previous_values),
        len(current_values),
        ks_location,
    )


def test_ks_statistics_match_brute_force(spark_at_scale):
    rng = random.Random(0)

    def make_row(is_current):
        skewed_value = rng.choice([7, 7, None, rng.randrange(20)])
        shifted_value = rng.randrange(9) + 50 * is_current
        return (
            rng.randrange(-(2**62), 2**62),
            skewed_value,
            3,
            None if is_current else 1,
            None,
            shifted_value,
        )

    columns = ["wide", "hot", "equal", "lost", "never", "apart"]
    samples = [
        [make_row(is_current) for _ in range(size)]
        for is_current, size in ((False, 300), (True, 470))
    ]
    dfs = [
        make_df(spark_at_scale, ", ".join(f"{name} long" for name in columns), rows)
        for rows in samples
    ]
    expected = [
        (name, *brute_force(*values))
        for name, *values in zip(columns, *(zip(*rows) for rows in samples))
    ]
    assert_rows(kolmogorov_smirnov(*dfs, columns), expected)


def test_rounded_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("0.01", 2): "0.01",
        ("-0.01", 2): "-0.01",
        ("49999999999.99", 10**13): "0.00",
        ("-0.05", 3): "-0.02",
    }
    totals = make_df(
        spark,
        "total decimal(25,2), n long",
        [(Decimal(total), n) for total, n in cases] + [(None, 0)],
    )
    means = [
        row[0] for row in totals.select(rounded_mean(col("total"), col("n"))).collect()
    ]
    assert means == [*map(Decimal, cases.values()), None]


def test_drift_check_fails_at_exact_threshold(spark, source_of):
    source = source_of(
        src_orders=[(key, key, "F", 1, date(2023, 12, 31)) for key in range(19)]
        + [(19, None, "F", 2)]
    )
    report = (
        check_distribution_drift(spark, source)
        .select("observed", "passed", "at_value")
        .distinct()
    )
    assert_rows(report, [(0.05, False, 1), (None, True, None)])


def test_distribution_drift_blocks_publish_even_when_sums_are_unchanged(
    spark, source_of, warehouse
):
    constant_source = source_of(src_orders=[(key, key, "F", 100) for key in range(10)])
    bimodal_source = source_of(
        src_orders=[(key, key, "F", 100 + 60 * (-1) ** key) for key in range(10)]
    )
    publish.publish_outreach(
        spark, constant_source, warehouse.root, "2024-07-01-00-00", max_shift=0.05
    )
    with pytest.raises(CheckFailed, match="check_name=distribution.*observed=0.5"):
        publish.publish_outreach(
            spark, bimodal_source, warehouse.root, "2024-07-01-00-01", max_shift=0.05
        )
    assert publish.read_published_mart(warehouse).first().run_id == "2024-07-01-00-00"
    assert (
        publish.publish_outreach(
            spark, bimodal_source, warehouse.root, "2024-07-01-00-01"
        ).count()
        == 10
    )
