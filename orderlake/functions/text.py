"""Strict parsing of delimited fields and normalization of contact details."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return rf"-?[0-9]+(\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, (IntegralType, DecimalType)):
        return "-?[0-9]+"
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`. Return null if it is empty, malformed or out of range.

    A plain cast would silently trim whitespace, drop extra decimal places and accept partial dates.
    """
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def is_dialable(phone: Column) -> Column:
    """Check whether a phone number has a nonzero digit, which excludes placeholders such as "none" or all zeros."""
    return phone.rlike("[1-9]")


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters from a phone number. Return null if it is not dialable."""
    return when(is_dialable(phone), regexp_replace(phone, "[^0-9]", ""))


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters in a name or address. Return null if the result is empty."""
    normalized = translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))
