"""Helpers to rename, select and cast columns. Missing or conflicting column names raise an error."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import DataType, DateType, StructType, TimestampType

from orderlake.functions.times import from_epoch_seconds


class ColumnError(ValueError):
    """Raised when required columns are missing or a rename would create duplicate columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def any_null(names: Iterable[str]) -> Column:
    return reduce(or_, [column(name).isNull() for name in names])


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ColumnError(f"missing columns {missing}; found {df.columns}")


def _with_names(df: DataFrame, names: list[str]) -> DataFrame:
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]:
        raise ColumnError(f"renaming would repeat the columns {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], missing_ok: bool = False
) -> DataFrame:
    """Rename columns simultaneously, so that two names can be swapped. Column order is preserved."""
    if not missing_ok:
        require_columns(df, mapping)
    return _with_names(df, [mapping.get(name, name) for name in df.columns])


def strip_prefix(df: DataFrame, length: int = 2, keep: Iterable[str] = ()) -> DataFrame:
    """Remove the first `length` characters from every column name except those in `keep`."""
    keep = set(keep)
    return _with_names(
        df, [name if name in keep else name[length:] for name in df.columns]
    )


def select_as(df: DataFrame, *names: str, **aliases: str) -> DataFrame:
    """Select the columns in `names` unchanged, followed by `aliases` given as `new_name="old_name"`."""
    require_columns(df, [*names, *aliases.values()])
    return df.select(
        *map(column, names), *[column(old).alias(new) for new, old in aliases.items()]
    )


def to_timestamp_ntz(df: DataFrame, name: str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC. Columns of other types are returned unchanged."""
    if not isinstance(df.schema[name].dataType, TimestampType):
        return column(name)
    return from_epoch_seconds(
        unix_micros(column(name)).cast("decimal(20,0)") / 1_000_000
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema` exactly.

    Missing columns and values that cannot be cast become null.
    """

    def cast_column(name: str, data_type: DataType) -> Column:
        if name not in df.columns:
            return lit(None).cast(data_type)
        return (
            to_timestamp_ntz(df, name)
            if isinstance(data_type, DateType)
            else column(name)
        ).try_cast(data_type)

    return df.select(
        *[cast_column(field.name, field.dataType).alias(field.name) for field in schema]
    )
