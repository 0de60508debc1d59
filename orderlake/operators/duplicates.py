"""Duplicate key detection. Comparisons are null-safe, and all occurrences count as duplicates, including the first.

Keys are counted by partial aggregation rather than in a window, so a hot key with billions of rows
is never shuffled to a single task in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderlake.operators.joins import Keys, skew_join, key_list
from orderlake.sources.scratch import materialize_for_size_estimate


def key_counts(df: DataFrame, keys: Keys) -> DataFrame:
    """Count rows per distinct key as `key_rows`. Existing `key_rows` counts from a finer grain are summed."""
    row_count = F.sum("key_rows") if "key_rows" in df.columns else count("*")
    return df.groupBy(*key_list(keys)).agg(row_count.alias("key_rows"))


def count_rows(condition: Column | None = None) -> Column:
    """Return an aggregate over `key_counts` that totals the row counts, optionally filtered by `condition`."""
    row_count = (
        col("key_rows") if condition is None else when(condition, col("key_rows"))
    )
    return coalesce(F.sum(row_count), lit(0))


def count_duplicate_rows() -> Column:
    """Return an aggregate over `key_counts` that counts the rows whose key occurs more than once."""
    return count_rows(col("key_rows") > 1)


def _duplicate_keys(df: DataFrame, keys: Keys) -> DataFrame:
    return materialize_for_size_estimate(
        key_counts(df, keys).filter(col("key_rows") > 1)
    )


def flag_duplicates(
    df: DataFrame, keys: Keys, flag_col: str = "is_duplicated"
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs more than once."""
    with_counts = skew_join(df, _duplicate_keys(df, keys), keys, nulls_match=True)
    return with_counts.withColumn(flag_col, col("key_rows").isNotNull()).drop(
        "key_rows"
    )


def duplicate_rows(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return skew_join(df, _duplicate_keys(df, keys), keys, "semi", nulls_match=True)
