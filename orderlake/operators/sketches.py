"""Estimate distinct counts in a single scan, with fixed memory and without shuffling keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from orderlake.operators.columns import column

# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 1024


def standard_error(size_log2: int) -> float:
    """Return the relative standard error of a sketch that retains `2 ** size_log2` hashes."""
    return 2 ** (-size_log2 / 2)


def estimate_combinations(
    df: DataFrame, column_sets: Sequence[Sequence[str]], size_log2: int
) -> DataFrame:
    """Return one row with `row_count` and distinct count `estimates` for each column set. Null counts as a value.

    A theta sketch retains the smallest hashes, so neither row order nor duplicates affect an estimate.
    """
    names = sorted({name for columns in column_sets for name in columns})
    # Spark's hash skips nulls, so include a null flag to distinguish (1, null) from (null, 1).
    hashed = df.select(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("_group"),
        *[xxhash64(column(name), column(name).isNull()).alias(name) for name in names],
    )
    sketches = {
        f"sketch_{index}": theta_sketch_agg(xxhash64(*map(column, columns)), size_log2)
        for index, columns in enumerate(column_sets)
    }
    groups = (
        hashed.groupBy("_group")
        .agg(count("*"), *sketches.values())
        .toDF("_group", "rows", *sketches)
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, size_log2)) for name in sketches
    ]
    return groups.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        array(*estimates).alias("estimates"),
    )
