"""Compact binary keys for comparing values of any type across columns or without shuffling the full values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    char,
    concat,
    length,
    sha2,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

_DIGEST_BYTES = 32
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_binary_key(value: Column, data_type: DataType) -> Column:
    """Return the serialized value if it is under 32 bytes, else its SHA-256. Within a type, keys match iff values do.

    Nulls are preserved. As in a join, NaN equals NaN and -0.0 equals 0.0.
    """
    if isinstance(data_type, (FloatType, DoubleType)):
        value = value + 0.0
    elif isinstance(data_type, TimestampType):
        value = unix_micros(value)
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        value = to_json(value, _LOSSLESS_JSON_OPTIONS)
    serialized = (
        value
        if isinstance(data_type, BinaryType)
        else value.cast("string").cast("binary")
    )
    return when(length(serialized) < _DIGEST_BYTES, serialized).otherwise(
        unhex(sha2(serialized, 256))
    )


def combine_binary_keys(keys: Sequence[Column]) -> Column:
    """Combine `to_binary_key` results into one composite key. Return null if any of them is null."""
    if len(keys) == 1:
        return keys[0]
    length_prefixed = [
        concat(char(length(key)).cast("binary"), key) for key in keys[:-1]
    ]
    return to_binary_key(concat(*length_prefixed, keys[-1]), BinaryType())
