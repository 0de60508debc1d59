"""Catalog tables bucketed by a single key, so that Spark can join and aggregate on it without a shuffle.

Spark reads bucketing metadata only from the catalog, which does not persist without a metastore. The files are
therefore committed to a warehouse together with their bucket spec, so any session can register them again.
"""

import hashlib
import math
import uuid

from pyspark.sql import DataFrame

from orderlake.operators.sizes import input_bytes, shuffle_partitions
from orderlake.sources.files import Folder
from orderlake.sources.warehouse import Transaction, Snapshot

_BUCKET_BYTES = 256 * 1024 * 1024
_MIN_BUCKETS = 8
# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 2**16
# Table property that marks tables registered by this module and records which version each points to.
_FOLDER_PROPERTY = "orderlake.folder"


class TableNameConflict(RuntimeError):
    """Raised when the catalog already has a table with this name that was not registered by this module."""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _entry(name: str) -> str:
    return f"bucketed_{name}"


def bucket_count(largest_df: DataFrame) -> int:
    """Choose a power-of-two bucket count for tables that will be joined, based on the stored size of the largest."""
    size_bytes = input_bytes(largest_df)
    target = (
        shuffle_partitions(largest_df.sparkSession)
        if size_bytes is None
        else math.ceil(size_bytes / _BUCKET_BYTES)
    )
    return min(2 ** (max(target, _MIN_BUCKETS) - 1).bit_length(), _MAX_BUCKETS)


def ensure_database(snapshot: Snapshot, name: str | None = None) -> str:
    """Create a database if it does not exist and return its name. Defaults to one database per warehouse."""
    root = Folder(snapshot.spark, snapshot.root).uri()
    name = name or f"orderlake_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    snapshot.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(f'{root}/databases/{name}')}"
    )
    return name


def write_bucketed(
    draft: Transaction, database: str, name: str, df: DataFrame, key: str, buckets: int
) -> None:
    """Write a new table version in a transaction. Each bucket is one sorted file, or several if skewed by a hot key."""
    path = Folder(draft.spark, draft.new_folder(_entry(name))).uri()
    # Bucketed writes require a catalog table. This one is external, so dropping it keeps the data files.
    temp_table = f"{database}.{name}_{uuid.uuid4().hex}"
    writer = df.hint("rebalance", buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(temp_table, format="parquet", path=path)
    draft.spark.sql(f"DROP TABLE {temp_table}")
    draft.set_note(
        f"{_entry(name)}.layout",
        {"columns": df.schema.toDDL(), "key": key, "buckets": buckets},
    )


def register_table(snapshot: Snapshot, database: str, name: str) -> DataFrame:
    """Point the catalog table `<database>.<name>` at the committed version and return it. Only metadata is touched."""
    spark = snapshot.spark
    table = f"{database}.{name}"
    folder = Folder(spark, snapshot.folder(_entry(name))).uri()
    layout = snapshot.note(f"{_entry(name)}.layout")
    if spark.catalog.tableExists(table):
        registered_folder = dict(
            spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        ).get(_FOLDER_PROPERTY)
        if (
            registered_folder is None
            or spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise TableNameConflict(
                f"{table} exists and will not be replaced; choose another database"
            )
        if registered_folder == folder:
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"""CREATE TABLE {table} ({layout["columns"]}) USING parquet
            CLUSTERED BY ({layout["key"]}) SORTED BY ({layout["key"]}) INTO {layout["buckets"]} BUCKETS
            LOCATION {_quote_sql_string(folder)} TBLPROPERTIES ({_quote_sql_string(_FOLDER_PROPERTY)} = {_quote_sql_string(folder)})"""
    )
    return spark.table(table)
