"""Input schema conventions and helpers shared by the corpus operators.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Both are nullable, and duplicate rows are allowed.
A null text is treated as empty. Other columns may have any name; operators ignore them or pass them through unchanged.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, xxhash64

from orderlake.operators.sizes import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_GROUPS_PER_TASK = 32


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def tokenizer_path(filename: str) -> str:
    """Return the path of `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key(*label_cols: str) -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated.

    Rows with the same id, text and `label_cols` share a key. All fields are declared nullable to match the schema of a
    stored key; otherwise a join would cast the key and trigger an extra shuffle.
    """
    fields = [
        "doc_id: long",
        "text_hash: long",
        *[f"{name}: string" for name in label_cols],
    ]
    return struct("doc_id", xxhash64(text_or_empty()), *label_cols).cast(
        f"struct<{', '.join(fields)}>"
    )


def document_sort_key() -> Column:
    """Build a sort key from the `document_key` fields: `doc_id` with nulls last, then `text_hash`."""
    return struct(isnull("doc_id").alias("is_nameless"), "doc_id", "text_hash")


def wrap_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct so that `extra_cols` can be added without column name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )


def first_per_key(wrapped_df: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate wrapped rows on `key`, keeping the first by `order_by`. Ties are broken by the non-text columns.

    Spark also applies the limit before the shuffle, so each task shuffles only one row per key.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(*order_by, tiebreaker)
    )
    return wrapped_df.withColumn("place", row_number).filter("place = 1").drop("place")


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group rows by `group_col` and assign the groups to partitions round-robin.

    Group ids must be below `num_groups`, and each group is expected to be a few megabytes in size.
    """
    num_partitions = min(
        num_groups,
        max(shuffle_partitions(df.sparkSession), num_groups // _MAX_GROUPS_PER_TASK),
    )
    return df.repartitionById(num_partitions, col(group_col)).groupBy(group_col)
