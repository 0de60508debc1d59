"""Generic data quality checks. Each returns a small report for `gate.enforce`."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from orderlake.functions.times import (
    floor_to_seconds,
    seconds_between,
    timestamp_literal,
)
from orderlake.operators.columns import any_null, column, to_timestamp_ntz
from orderlake.operators.duplicates import count_duplicate_rows, count_rows, key_counts
from orderlake.operators.joins import Keys, join_on_keys, key_list
from orderlake.quality.gate import report_columns

# Freshness SLA: the maximum allowed age of the data.
MAX_AGE_HOURS = 12


def unique(df: DataFrame, keys: Keys, table: str) -> DataFrame:
    """Report the number of rows whose key occurs more than once."""
    subject = lit(f"{table}({','.join(key_list(keys))})")
    duplicate_counts = key_counts(df, keys).agg(count_duplicate_rows().alias("rows"))
    return duplicate_counts.select(*report_columns("unique", subject, col("rows")))


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, row count and null count, computed in a single scan."""
    non_null_counts = [count(column(name)) for name in df.columns]
    counts = df.agg(count("*").alias("rows"), array(*non_null_counts).alias("filled"))
    return counts.select("rows", posexplode("filled").alias("index", "filled")).select(
        get(lit(df.columns), "index").alias("column_name"),
        (col("index") + 1).alias("column_position"),
        col("rows").alias("row_count"),
        (col("rows") - col("filled")).alias("null_count"),
    )


def not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Report the number of nulls in each of `columns`. Empty strings do not count as null."""
    subject = concat(lit(f"{table}."), "column_name")
    return null_counts(df.select(*columns)).select(
        *report_columns("not_null", subject, col("null_count"))
    )


def check_column_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]], table: str
) -> DataFrame:
    """Report how many non-null values in each column do not exactly match an accepted value, with an `example`."""
    column_results = []
    for name, values in accepted_values.items():
        invalid_value = when(~column(name).isin(*values), column(name))
        column_results.append(
            struct(lit(f"{table}.{name}"), count(invalid_value), F.min(invalid_value))
        )
    counts = df.agg(array(*column_results).alias("all")).select(
        inline("all").alias("subject", "rows", "example")
    )
    return counts.select(
        *report_columns("accepted_values", col("subject"), col("rows")), "example"
    )


def check_table_freshness(
    df: DataFrame,
    time_column: str,
    table: str,
    as_of: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Report the hours from the `latest` timestamp in `time_column` to `as_of`. A table with no timestamps fails."""
    max_time_df = df.agg(F.max(time_column).alias("latest"))
    latest_df = max_time_df.select(
        floor_to_seconds(
            to_timestamp_ntz(max_time_df, "latest").cast("timestamp_ntz")
        ).alias("latest")
    )
    age_hours = (
        seconds_between(col("latest"), timestamp_literal(as_of)).cast("double") / 3600
    )
    return latest_df.select(
        *report_columns(
            "freshness", lit(f"{table}.{time_column}"), age_hours, max_age_hours
        ),
        "latest",
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: Keys) -> DataFrame:
    """Count child rows with a null in any key column, and orphan rows with no matching parent. Only orphans fail.

    Both sides are reduced to one row per key before the join, so hot keys do not cause skew.
    """
    parent_keys = (
        parent.select(*key_list(keys)).distinct().withColumn("known", lit(True))
    )
    has_null_key = any_null(key_list(keys))
    is_orphan = ~has_null_key & col("known").isNull()
    metrics = join_on_keys(key_counts(child, keys), parent_keys, keys, "left").agg(
        count_rows().alias("child_rows"),
        count_rows(has_null_key).alias("null_rows"),
        count_rows(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return metrics.withColumn("passed", col("orphan_rows") == 0)
