"""Helpers to create and combine DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.operators.sizes import shuffle_partitions

_RUN_LENGTH = 10_000
_BUCKETS_PER_TASK = 4

Schema = StructType | str


def _parse_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def one_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        one_row(spark, lit(None).cast(_parse_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def small_frame(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows computed on the driver, such as report rows."""
    schema = _parse_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify the sections of a combined report."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row over the range 1 to `end` inclusive (`end` must be >= 1). Long ranges are split across tasks."""
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1).cast("long"), end, lit(_RUN_LENGTH)))
    )
    numbers = sequence("_first", least(end, col("_first") + _RUN_LENGTH - 1))
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_first")


def hash_bucket(buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket ID in the range [0, `buckets`)."""
    return pmod(xxhash64(*keys), lit(buckets)).cast("int")


def group_by_bucket(df: DataFrame, buckets: int, *keys: Column | str) -> GroupedData:
    """Group rows by a `bucket` column holding the keys' `hash_bucket`, distributing buckets evenly across tasks."""
    tasks = min(
        buckets, max(shuffle_partitions(df.sparkSession), buckets // _BUCKETS_PER_TASK)
    )
    return (
        df.withColumn("bucket", hash_bucket(buckets, *keys))
        .repartitionById(tasks, col("bucket"))
        .groupBy("bucket")
    )
