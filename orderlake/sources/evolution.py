"""Schema evolution: compare stored and incoming schemas and merge them with lossless type widening."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
)

ADDED = "added"
DROPPED = "dropped"
WIDENED = "widened"
REFUSED = "refused"

# Precision of each binary numeric type: it represents every integer below 2**bits exactly.
_PRECISION_BITS = {
    ByteType: 7,
    ShortType: 15,
    IntegerType: 31,
    LongType: 63,
    FloatType: 24,
    DoubleType: 53,
}
_FLOAT_TYPES = (FloatType, DoubleType)


def _exact_integer_limit(data_type: NumericType) -> int:
    if isinstance(data_type, DecimalType):
        return 10 ** (data_type.precision - data_type.scale) - 1
    return 2 ** _PRECISION_BITS[type(data_type)]


def _is_numeric_supertype(wide: NumericType, narrow: NumericType) -> bool:
    if isinstance(narrow, _FLOAT_TYPES) and not isinstance(wide, _FLOAT_TYPES):
        return False
    return getattr(wide, "scale", 0) >= getattr(
        narrow, "scale", 0
    ) and _exact_integer_limit(wide) >= _exact_integer_limit(narrow)


def is_lossless_supertype(wide: DataType, narrow: DataType) -> bool:
    """Return whether the atomic type `wide` can represent every value of `narrow` exactly."""
    if isinstance(wide, NumericType) and isinstance(narrow, NumericType):
        return _is_numeric_supertype(wide, narrow)
    return wide == narrow or (wide, narrow) == (TimestampNTZType(), DateType())


class ColumnChange(NamedTuple):
    """A column change (`ADDED`, `DROPPED`, `WIDENED` or `REFUSED`) with the stored and incoming types.

    Nested fields are named by their path, such as `address.town`, `phones.element` or `limits.value`.
    """

    name: str
    change: str
    old_type: DataType | None
    new_type: DataType | None

    def needs_rewrite(self) -> bool:
        """Return whether existing files need rewriting. Spark widens Parquet on read within a numeric type family."""
        families = (IntegralType, DecimalType, _FLOAT_TYPES)
        same_family = any(
            isinstance(self.old_type, family) and isinstance(self.new_type, family)
            for family in families
        )
        return self.change == WIDENED and not same_family


@dataclass(frozen=True)
class SchemaEvolution:
    """The merged `schema`, which fits both the stored and incoming data unless one of the `changes` is `REFUSED`."""

    schema: StructType
    changes: list[ColumnChange]

    @property
    def is_lossless(self) -> bool:
        return all(change.change != REFUSED for change in self.changes)


def _merge_types(
    path: str, old: DataType, new: DataType, changes: list[ColumnChange]
) -> DataType:
    """Merge a column's old and new types, appending any schema changes to `changes`."""
    match old, new:
        case StructType(), StructType():
            return _merge_fields(f"{path}.", old, new, changes)
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(
                    f"{path}.element", old.elementType, new.elementType, changes
                )
            )
        case MapType(), MapType():
            key_type = _merge_types(f"{path}.key", old.keyType, new.keyType, changes)
            return MapType(
                key_type,
                _merge_types(f"{path}.value", old.valueType, new.valueType, changes),
            )
    if is_lossless_supertype(old, new):
        return old
    changes.append(
        ColumnChange(
            path, WIDENED if is_lossless_supertype(new, old) else REFUSED, old, new
        )
    )
    return new


def _merge_fields(
    prefix: str, old: StructType, new: StructType, changes: list[ColumnChange]
) -> StructType:
    incoming_fields = {field.name.lower(): field for field in new}
    merged = StructType()
    for field in old:
        path = prefix + field.name
        data_type = field.dataType
        if matching_field := incoming_fields.pop(field.name.lower(), None):
            data_type = _merge_types(path, data_type, matching_field.dataType, changes)
        else:
            changes.append(ColumnChange(path, DROPPED, data_type, None))
        merged.add(field.name, data_type)
    for field in incoming_fields.values():
        changes.append(ColumnChange(prefix + field.name, ADDED, None, field.dataType))
        merged.add(field.name, field.dataType)
    return merged


def evolve_schema(stored: StructType, incoming: StructType) -> SchemaEvolution:
    """Merge schemas recursively by case-insensitive name. Stored columns keep their order; new ones are appended."""
    changes = []
    return SchemaEvolution(
        _merge_fields("", stored, incoming, changes).toNullable(), changes
    )
