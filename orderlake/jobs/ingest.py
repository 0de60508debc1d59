"""Bronze ingestion jobs: copy source tables, conform a second source, and parse delimited text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, md5, size, split, unhex, when
from pyspark.sql.types import StructType

from orderlake.functions.text import parse_strictly
from orderlake.operators.columns import (
    conform_to_schema,
    rename_columns,
    require_columns,
    strip_prefix,
)
from orderlake.operators.frames import with_labels, union_all
from orderlake.operators.incremental import unseen_rows
from orderlake.plans.bronze import CORE_ROLES, KEY_NAMES, LINE_SCHEMA, ORDER_SCHEMA
from orderlake.plans.model import Model
from orderlake.quality.checks import null_counts
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike, as_source, narrow_source
from orderlake.sources.warehouse import Snapshot, Warehouse

CONFORMED_ORDERS_TABLE = "conformed_orders"
EXPORTED_LINES_TABLE = "exported_lines"
REJECTED_LINES_TABLE = "quarantined_lines"


def bronze_load(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Copy the five core tables to bronze in one commit and return row and null counts for each column."""
    model = Model(spark, source, *CORE_ROLES)
    tables = {role: model.bronze(role) for role in CORE_ROLES}
    with Warehouse(spark, warehouse_root).change() as txn:
        map_concurrently(spark, lambda role: txn.replace(role, tables[role]), tables)
    return union_all(
        with_labels(null_counts(txn.read(role)), table_name=role) for role in tables
    )


def conformed_orders(raw_df: DataFrame, source_table: str) -> DataFrame:
    """Conform orders from any source to the bronze schema. Only the order key column is required."""
    renamed_df = rename_columns(strip_prefix(raw_df), KEY_NAMES, missing_ok=True)
    require_columns(renamed_df, ["order_key"])
    return with_labels(
        conform_to_schema(renamed_df, ORDER_SCHEMA), source_table=source_table
    )


def bronze_orders_conformed(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Write orders from both source systems to one bronze table with standard column names and types."""
    systems = [as_source(source), narrow_source(source)]
    order_dfs = [
        conformed_orders(system.read(spark, "orders"), system.table_name("orders"))
        for system in systems
    ]
    return Warehouse(spark, warehouse_root).replace(
        CONFORMED_ORDERS_TABLE, union_all(order_dfs)
    )


def parse_lines(
    records: DataFrame, schema: StructType = LINE_SCHEMA, required: str = "order_key"
) -> DataFrame:
    """Parse `raw_line` into typed columns and add a rejection `reason`, which is null for valid lines.

    Fields are pipe-delimited with no quoting, so a "|" inside a comment is reported as a field count mismatch.
    """
    fields = col("fields")
    raw_values = {
        name: get(fields, position) for position, name in enumerate(schema.names)
    }
    typed_df = records.withColumn("fields", split("raw_line", r"\|", -1)).withColumns(
        {
            field.name: parse_strictly(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    has_bad_value = col(required).isNull()
    for name, raw_value in raw_values.items():
        has_bad_value |= col(name).isNull() & (raw_value != "")
    reason = when(~size(fields).eqNullSafe(len(schema)), "field_count").when(
        has_bad_value, "bad_value"
    )
    return typed_df.withColumn("reason", reason).drop("fields")


def load_line_export(warehouse: Warehouse, records: DataFrame) -> None:
    """Append new records to the typed line table, quarantining invalid ones with their raw text.

    Valid lines keep a hash of their raw text in `line_digest` so that resent duplicates can be detected.
    """
    is_rejected = col("reason").isNotNull()
    with warehouse.change() as txn:
        if EXPORTED_LINES_TABLE in txn:
            records = unseen_rows(records, read_loaded_records(txn), "record_id")
        hashed_df = parse_lines(records).withColumn(
            "line_digest", unhex(md5("raw_line"))
        )
        parsed_df = hashed_df.withColumn("raw_line", when(is_rejected, col("raw_line")))
        if EXPORTED_LINES_TABLE not in txn:
            txn.create(
                EXPORTED_LINES_TABLE, parsed_df.drop("raw_line", "reason").schema
            )
            txn.create(
                REJECTED_LINES_TABLE,
                parsed_df.drop(*LINE_SCHEMA.names, "line_digest").schema,
            )
        txn.append_routed(
            parsed_df,
            when(is_rejected, REJECTED_LINES_TABLE).otherwise(EXPORTED_LINES_TABLE),
        )


def read_loaded_records(snapshot: Snapshot) -> DataFrame:
    """Return all loaded records with their status. Typed columns are populated only when the status is "ok"."""
    valid_df = snapshot.read(EXPORTED_LINES_TABLE).select(
        "record_id", lit("ok").alias("status"), *LINE_SCHEMA.names
    )
    rejected_df = snapshot.read(REJECTED_LINES_TABLE).select(
        "record_id", col("reason").alias("status")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def bronze_line_export_load(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Load the delimited order line files. The load is idempotent and does not fail on malformed lines."""
    warehouse = Warehouse(spark, warehouse_root)
    load_line_export(warehouse, as_source(source).read(spark, "line_export"))
    return read_loaded_records(warehouse.snapshot())
