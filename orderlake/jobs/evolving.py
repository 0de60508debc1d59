"""Load bronze tables with schema evolution from a source that adds, drops and widens columns.

A delivery is a group of new Parquet files in one folder with matching column types. Its rows, report and file names
are committed atomically, so an interrupted load loses no data and reruns are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, regexp_replace, substr
from pyspark.sql.types import StructType

from orderlake.jobs.deliveries import (
    DeliveryLog,
    read_compatible_file_groups,
    append_with_schema_evolution,
    compare_delivery_schema,
)
from orderlake.operators.frames import small_frame
from orderlake.session import run_concurrently
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.files import Folder
from orderlake.sources.warehouse import MAX_FOLDERS, Transaction, Snapshot, Warehouse

# Holds each row's delivery ID in the bronze and quarantine tables.
DELIVERY_COLUMN = "_delivery"

_FILES_SCHEMA = "file string, delivery int"


@dataclass(frozen=True)
class EvolvingBronze:
    """The bronze table for one input, with its quarantine tables and schema change report."""

    role: str

    @property
    def table(self) -> str:
        return f"evolving_bronze_{self.role}"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all loaded rows with the latest schema. Columns missing from a delivery are null in its rows."""
        return snapshot.read(self.table)

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per delivery and changed column, or one with a null column name if none changed."""
        return DeliveryLog(self.table).report(snapshot)

    def quarantine(self, snapshot: Snapshot) -> list[DataFrame]:
        """Return each quarantined delivery in full, with its original column types."""
        return DeliveryLog(self.table).quarantine(snapshot)

    def load(self, warehouse: Warehouse, landing: str) -> None:
        """Ingest new files under `<landing>/<role>`, ordering folders by their latest file modification time."""
        root = Folder(warehouse.spark, f"{landing}/{self.role}").uri()
        for new_files in self._new_files(warehouse.snapshot(), root):
            for paths, raw_df in read_compatible_file_groups(
                warehouse.spark, [f"{root}/{file}" for file in new_files]
            ):
                with warehouse.change() as txn:
                    self._take(
                        txn, [path.removeprefix(f"{root}/") for path in paths], raw_df
                    )

    def _new_files(self, snapshot: Snapshot, root: str) -> list[list[str]]:
        reader = snapshot.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        all_files_df = reader.load(root).select(
            substr("path", lit(len(root) + 2)).alias("file"), "modificationTime"
        )
        new_files_df = all_files_df.join(
            snapshot.read_or_empty(f"{self.table}_files", _FILES_SCHEMA), "file", "anti"
        )
        by_folder = new_files_df.groupBy(regexp_replace("file", "[^/]*$", ""))
        folders_df = by_folder.agg(F.max("modificationTime"), collect_list("file"))
        return [
            sorted(files)
            for _, _, files in sorted(
                folders_df.collect(), key=lambda row: (row[1], row[0])
            )
        ]

    def _take(self, txn: Transaction, files: list[str], raw_df: DataFrame) -> None:
        delivery_log = DeliveryLog(self.table)
        delivery_id = delivery_log.count(txn) + 1
        table_schema = (
            txn.read(self.table).drop(DELIVERY_COLUMN).schema
            if self.table in txn
            else StructType()
        )
        delivery_df, evolution = compare_delivery_schema(
            table_schema, raw_df, self.role
        )
        delivery_df = delivery_df.select(lit(delivery_id).alias(DELIVERY_COLUMN), "*")
        if evolution.is_lossless:
            delivery_df = append_with_schema_evolution(txn, self.table, delivery_df)
        processed_files_df = small_frame(
            txn.spark, _FILES_SCHEMA, [(file, delivery_id) for file in files]
        )
        run_concurrently(
            txn.spark,
            lambda: delivery_log.enter(txn, delivery_df, evolution),
            lambda: txn.append(f"{self.table}_files", processed_files_df),
        )


def load_evolving_bronze(
    spark: SparkSession, source: SourceLike, warehouse_root: str, role: str = "orders"
) -> DataFrame:
    """Append new files under `<source>/<role>` to bronze with schema evolution and return the report.

    When types differ, bronze uses the wider one. If neither can hold all values of the other, the whole delivery is
    quarantined, bronze is left unchanged and the load continues. The same rules apply to nested fields in structs,
    arrays and maps.
    """
    warehouse = Warehouse(spark, warehouse_root)
    bronze = EvolvingBronze(role)
    bronze.load(warehouse, as_source(source).location)
    warehouse.compact(MAX_FOLDERS)
    return bronze.report(warehouse.snapshot())
