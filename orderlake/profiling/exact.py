"""Exact profiling of columns, candidate keys and relationships between tables."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from orderlake.operators.columns import column
from orderlake.operators.duplicates import count_rows, key_counts
from orderlake.operators.frames import with_labels, one_row, union_all
from orderlake.operators.joins import Keys, key_list
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike

# Candidate keys to profile, as (raw input, key columns).
GRAIN_CANDIDATES = [
    ("orders", ["o_orderkey"]),
    ("orders", ["o_custkey", "o_orderdate"]),
    ("lineitem", ["l_orderkey"]),
    ("lineitem", ["l_orderkey", "l_linenumber"]),
    ("partsupp", ["ps_partkey", "ps_suppkey"]),
    ("order_feed", ["o_orderkey", "changed_at"]),
]

# Joins to profile, as (left input, right input, bronze join keys).
JOIN_CANDIDATES = [
    ("orders", "customer", ["customer_key"]),
    ("customer", "orders", ["customer_key"]),
    ("orders", "customer_feed", ["customer_key"]),
    ("orders", "lineitem", ["order_key"]),
    ("customer", "nation", ["nationkey"]),
    ("lineitem", "partsupp", ["partkey", "suppkey"]),
]


def _profile_same_type_columns(df: DataFrame, names: list[str]) -> DataFrame:
    unpivoted = df.unpivot([], [column(name) for name in names], "column_name", "value")
    all_columns = one_row(df.sparkSession, explode(lit(names)).alias("column_name"))
    counts = key_counts(unpivoted, ["column_name", "value"]).unionByName(
        all_columns, allowMissingColumns=True
    )
    return counts.groupBy("column_name").agg(
        count_rows().alias("row_count"),
        count_rows(col("value").isNull()).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the row count, null count, distinct count, minimum and maximum of each column.

    Columns of the same type are unpivoted and aggregated together, so each is read once and compared in its own type.
    """
    types = dict(df.dtypes)
    columns_by_type = groupby(sorted(df.columns, key=types.get), key=types.get)
    return union_all(
        _profile_same_type_columns(df, list(names)) for _, names in columns_by_type
    )


def measure_key_uniqueness(df: DataFrame, keys: Keys) -> DataFrame:
    """Report whether `keys` uniquely identify each row, with duplication metrics. Null is treated as a regular value."""
    metrics = key_counts(df, keys).agg(
        count_rows().alias("row_count"),
        count("*").alias("key_count"),
        coalesce(F.max("key_rows"), lit(0)).alias("max_rows_per_key"),
    )
    return metrics.withColumn("is_grain", col("key_count") == col("row_count"))


def relationship(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Determine the join cardinality (1:1, 1:N, N:1 or N:M) from per-key counts, without running the full join."""
    keys = key_list(keys)
    left_counts = key_counts(left, keys).withColumnRenamed("key_rows", "left_rows")
    right_counts = key_counts(right, keys).withColumnRenamed("key_rows", "right_rows")
    metrics = left_counts.join(right_counts, keys).agg(
        count("*").alias("matched_keys"),
        F.max("left_rows").alias("max_left_rows"),
        F.max("right_rows").alias("max_right_rows"),
    )
    many_left = col("max_left_rows") > 1
    many_right = col("max_right_rows") > 1
    cardinality = (
        when(many_left & many_right, "N:M")
        .when(many_left, "N:1")
        .when(many_right, "1:N")
    )
    return metrics.withColumn(
        "relationship", cardinality.when(col("matched_keys") > 0, "1:1")
    )


def profile_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile every column of the customer, orders and lineitem inputs."""
    roles = ("customer", "orders", "lineitem")
    model = Model(spark, source, *roles)
    return union_all(
        with_labels(
            column_profile(model.raw(role)), table_name=model.source.table_name(role)
        )
        for role in roles
    )


def profile_grain(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the uniqueness of each input's candidate keys."""
    model = Model(spark, source, *{role for role, _ in GRAIN_CANDIDATES})
    return union_all(
        with_labels(
            measure_key_uniqueness(model.raw(role), keys),
            subject=model.source.describe_key(role, keys),
        )
        for role, keys in GRAIN_CANDIDATES
    )


def profile_relationships(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the cardinality of the model's existing and potential joins."""
    model = Model(
        spark,
        source,
        *{role for candidate in JOIN_CANDIDATES for role in candidate[:2]}
    )
    return union_all(
        with_labels(
            relationship(model.bronze(left), model.bronze(right), keys),
            left_table=model.source.table_name(left),
            right_table=model.source.table_name(right),
        )
        for left, right, keys in JOIN_CANDIDATES
    )
