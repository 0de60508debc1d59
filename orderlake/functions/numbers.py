"""Arithmetic for monetary amounts and run metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    log1p,
    nullif,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

_LONG_LIMIT = 2.0**63


def percentage_difference(a: Column, b: Column) -> Column:
    """Return the symmetric percentage difference between two numbers, relative to their mean.

    The result is 0 if both are zero, 100 if exactly one is, and null if nonzero inputs have a mean of zero.
    """
    a, b = a.cast("double"), b.cast("double")
    zero_count = (a == 0).cast("int") + (b == 0).cast("int")
    relative_diff = F.abs(try_divide(a - b, (a + b) / 2))
    return (
        when(zero_count == 0, relative_diff * 100)
        .when(zero_count == 1, 100.0)
        .when(zero_count == 2, 0.0)
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a number or numeric string toward zero. Return null if it is not finite or overflows a long."""
    number = number.try_cast("double")
    return when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("long")
    )


def truncate(number: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return coalesce(truncate_to_long(number).cast("double"), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def mean_of_total(total: Column, count: Column, total_type: DataType) -> Column:
    """Return the mean as a double, or null if the count is zero.

    A decimal total is scaled to an integer before the division, so the result is rounded only once
    and is independent of row order and partitioning.
    """
    scale_factor = 10 ** total_type.scale if isinstance(total_type, DecimalType) else 1
    return try_divide(
        (total * scale_factor).cast("double"), count * float(scale_factor)
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Round the exact mean of whole cents once to the cent, half away from zero. Return null if the count is zero."""
    cents = (total * 100).cast("decimal(30,0)")
    count = nullif(count, lit(0))
    rounded = call_function(
        "div", 2 * cents + when(cents < 0, -count).otherwise(count), 2 * count
    )
    return (rounded * Decimal("0.01")).cast("decimal(18,2)")


def differs(a: Column, b: Column, tolerance: float = 1e-6) -> Column:
    """Check whether two numbers differ by more than the tolerance, or exactly one of them is null."""
    return coalesce(F.abs(a - b) > tolerance, a.isNull() != b.isNull())


def signed_log(number: Column) -> Column:
    """Apply a signed log1p transform, which compresses heavy-tailed values while preserving sign and zero."""
    number = number.cast("double")
    return signum(number) * log1p(F.abs(number))


def is_under(number: Column, threshold: float) -> Column:
    """Check whether a number is below a threshold. Return false for null and NaN."""
    return coalesce(number < threshold, lit(False))
