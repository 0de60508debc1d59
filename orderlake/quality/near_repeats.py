"""Detect near-duplicates that a key check misses: accounts whose names differ only by case or a typo."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from orderlake.functions.text import normalize_text
from orderlake.operators.columns import select_as
from orderlake.operators.components import connected_components
from orderlake.operators.edit_distance import edit_distance_pairs
from orderlake.operators.joins import skew_join
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage


def _cluster_distinct_texts(text_counts: DataFrame, max_edits: int) -> DataFrame:
    """Return `linked_rows` (the count of other matching rows), `group_key` and `group_size` per distinct `text`."""
    pairs = stage(edit_distance_pairs(text_counts, max_edits).select("id", "partner"))
    symmetric_pairs = pairs.union(pairs.select("partner", "id"))
    neighbors = skew_join(
        symmetric_pairs,
        text_counts.selectExpr("id AS partner", "rows"),
        "partner",
        "inner",
    )
    neighbor_counts = neighbors.groupBy("id").agg(F.sum("rows").alias("near_rows"))
    joined = text_counts.join(neighbor_counts, "id", "left").join(
        connected_components(pairs).toDF("id", "root"), "id", "left"
    )
    linked_rows_expr = "rows - 1 + coalesce(near_rows, 0) AS linked_rows"
    clustered = stage(
        joined.selectExpr(
            "text", "rows", linked_rows_expr, "coalesce(root, id) AS group_key"
        )
    )
    group_sizes = clustered.groupBy("group_key").agg(F.sum("rows").alias("group_size"))
    return skew_join(clustered, group_sizes, "group_key", "inner").drop("rows")


def group_similar(df: DataFrame, key: str, text: Column, max_edits: int) -> DataFrame:
    """Cluster rows by the edit distance of `text`, adding `linked_rows`, `group_key` and `group_size`.

    `linked_rows` counts the other rows within `max_edits`, and a group is a connected component of those matches.
    `group_key` is the group's minimum `key` and `group_size` is its row count. `key` must be unique. Null text
    matches nothing. Texts are deduplicated before they are compared.
    """
    with_text = df.withColumn("_text", text)
    non_null_rows = with_text.filter("_text IS NOT NULL")
    text_counts = stage(
        non_null_rows.groupBy("_text")
        .agg(F.min(key), count("*"))
        .toDF("text", "id", "rows")
    )
    groups = _cluster_distinct_texts(text_counts, max_edits).withColumnRenamed(
        "text", "_text"
    )
    null_rows = with_text.filter("_text IS NULL").select(
        "*", expr("0L"), key, expr("1L")
    )
    return (
        skew_join(non_null_rows, groups, "_text", "inner")
        .union(null_rows)
        .drop("_text")
    )


def similar_customer_names(
    spark: SparkSession, source: SourceLike, max_edits: int = 1
) -> DataFrame:
    """Group accounts whose names are within `max_edits` edits after trimming spaces and lowercasing ASCII letters."""
    names = select_as(
        Model(spark, source).bronze("customer"), "customer_key", customer_name="name"
    )
    grouped = group_similar(
        names, "customer_key", normalize_text(col("customer_name")), max_edits
    )
    return grouped.withColumnRenamed("linked_rows", "linked_customers")
