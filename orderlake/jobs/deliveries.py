"""File ingestion with schema evolution, shared by the batch and streaming loads."""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from orderlake.operators.columns import ColumnError
from orderlake.operators.frames import empty_frame, with_labels, small_frame, union_all
from orderlake.plans.bronze import standardize_names
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.evolution import (
    REFUSED,
    ColumnChange,
    SchemaEvolution,
    evolve_schema,
)
from orderlake.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

LOADED, QUARANTINED = "loaded", "quarantined"

_REPORT_SCHEMA = "delivery int, status string, row_count long, column_name string, change string, old_type string, new_type string"
# Characters that Spark interprets as glob syntax in a path.
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def read_compatible_file_groups(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[list[str], DataFrame]]:
    """Read Parquet files with schema merging, splitting them into groups when their column types conflict."""
    if not paths:
        return
    try:
        df = spark.read.parquet(
            *[_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths], mergeSchema=True
        )
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error.java_exception):
            raise
        for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
            yield from read_compatible_file_groups(spark, half)
    else:
        yield paths, df


def compare_delivery_schema(
    table_schema: StructType, raw_df: DataFrame, role: str, missing_ok: bool = False
) -> tuple[DataFrame, SchemaEvolution]:
    """Return the delivery with standardized column names, along with its schema changes.

    If the names cannot be standardized, all columns are rejected.
    """
    try:
        standardized_df = standardize_names(raw_df, role, missing_ok)
    except ColumnError:
        return raw_df, SchemaEvolution(
            table_schema,
            [
                ColumnChange(field.name, REFUSED, None, field.dataType)
                for field in raw_df.schema
            ],
        )
    return standardized_df, evolve_schema(table_schema, standardized_df.schema)


def append_with_schema_evolution(
    txn: Transaction, table: str, rows: DataFrame
) -> DataFrame:
    """Append rows to a table, adding columns and widening types as needed, and return the rows as stored."""
    evolution = evolve_schema(
        txn.schema(table) if table in txn else StructType(), rows.schema
    )
    if not evolution.is_lossless:
        raise ColumnError(
            f"{table} holds {txn.schema(table).simpleString()}, not {rows.schema.simpleString()}"
        )
    if any(change.needs_rewrite() for change in evolution.changes):
        txn.replace(table, txn.read(table).to(evolution.schema))
    return txn.append(table, rows.to(evolution.schema), new_columns_ok=True)


def _type_name(kind: DataType | None) -> str | None:
    return None if kind is None else kind.simpleString()


@dataclass(frozen=True)
class DeliveryLog:
    """Audit log of the deliveries to one bronze table."""

    table: str

    def count(self, snapshot: Snapshot) -> int:
        return snapshot.note(f"{self.table}.deliveries", 0)

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per logged delivery and changed column, or one with a null column name if none changed."""
        return snapshot.read_or_empty(f"{self.table}_report", _REPORT_SCHEMA)

    def quarantine(self, snapshot: Snapshot) -> list[DataFrame]:
        """Return each quarantined delivery in full, with its original column types."""
        return [
            snapshot.read(name)
            for name in snapshot.tables()
            if name.startswith(f"{self.table}_refused_")
        ]

    def enter(
        self, txn: Transaction, rows: DataFrame, evolution: SchemaEvolution
    ) -> None:
        """Log the next delivery and quarantine it if loading it would lose data."""
        delivery_id = self.count(txn) + 1
        if not evolution.is_lossless:
            rows = txn.replace(f"{self.table}_refused_{delivery_id:09d}", rows)
            log.warning(
                "delivery %d does not fit %s and is quarantined",
                delivery_id,
                self.table,
            )
        summary = (
            delivery_id,
            LOADED if evolution.is_lossless else QUARANTINED,
            rows.count(),
        )
        change_rows = [
            (name, change, *map(_type_name, types))
            for name, change, *types in evolution.changes
        ]
        report_df = small_frame(
            txn.spark,
            _REPORT_SCHEMA,
            [summary + change_row for change_row in change_rows or [(None,) * 4]],
        )
        txn.append(f"{self.table}_report", report_df)
        txn.set_note(f"{self.table}.deliveries", delivery_id)


def check_deliveries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report schema changes for all bronze tables in the `source` warehouse. Quarantined deliveries fail the check."""
    snapshot = Warehouse(spark, as_source(source).location).snapshot()
    delivery_logs = [
        delivery_log
        for delivery_log in map(DeliveryLog, snapshot.tables())
        if delivery_log.count(snapshot)
    ]
    report_dfs = [
        with_labels(delivery_log.report(snapshot), subject=delivery_log.table)
        for delivery_log in delivery_logs
    ]
    report_df = union_all(
        [empty_frame(spark, f"subject string, {_REPORT_SCHEMA}"), *report_dfs]
    )
    return with_labels(report_df, check_name="columns").withColumn(
        "passed", col("status") == LOADED
    )
