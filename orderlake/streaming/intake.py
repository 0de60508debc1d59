"""Exactly-once file ingestion.

Spark's checkpoint records which files make up each micro-batch, and the warehouse commits the batch ID
atomically with its results. A batch replayed after a restart is recognized by its ID and skipped.

These jobs accept arbitrarily late data, so no watermark could bound Spark's state store. They keep
their state in warehouse tables instead, which can grow to any size and be pruned on read.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderlake.jobs.deliveries import (
    DeliveryLog,
    read_compatible_file_groups,
    compare_delivery_schema,
)
from orderlake.operators.columns import column
from orderlake.operators.frames import explode_range, empty_frame
from orderlake.operators.incremental import period_filters, period_boundaries, time_span
from orderlake.operators.joins import skew_join
from orderlake.plans.bronze import standardize_names
from orderlake.session import map_concurrently, run_concurrently
from orderlake.sources import schemas
from orderlake.sources.files import Folder
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Warehouse


class StreamInput(NamedTuple):
    """A file source's declared schema and the time column that usually determines its arrival order."""

    schema: StructType
    time: str


STREAM_INPUTS = {
    "orders": StreamInput(schemas.ORDERS, "o_orderdate"),
    "lineitem": StreamInput(schemas.LINEITEM, "l_shipdate"),
    "order_feed": StreamInput(schemas.ORDER_FEED, "landed_at"),
    "customer_feed": StreamInput(schemas.CUSTOMER_FEED, "landed_at"),
    "line_export": StreamInput(schemas.LINE_EXPORT, "landed_at"),
}
# By default Spark would ignore a late file that was written a week before the newest one.
FILE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Session config that splits a large backlog into several commits, so an interruption loses little work.
BATCH_BYTES_SETTING = "spark.orderlake.batchBytes"
_DEFAULT_BATCH_BYTES = 1024**4


class ArchiveChanged(RuntimeError):
    """Backfilled rows were modified or deleted in the archive, and a stream cannot retract them."""


def landing_folder(spark: SparkSession, landing: str, role: str) -> Folder:
    """Return an input's landing subfolder, creating it if no files have arrived yet. Raise if `landing` is missing."""
    if not Folder(spark, landing).exists():
        raise FileNotFoundError(f"there is no landing folder {landing}")
    folder = Folder(spark, f"{landing}/{role}")
    folder.create()
    return folder


def _read_landing_stream(spark: SparkSession, folder: Folder, role: str) -> DataFrame:
    schema = STREAM_INPUTS[role].schema
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(schema).options(
        **FILE_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    # A file with an unrelated schema would be read as all-null rows, so a null key fails the batch before it commits.
    key = schema.names[0]
    null_key_error = raise_error(
        concat(lit(f"rows without {key} in "), "_metadata.file_path")
    )
    return standardize_names(
        reader.parquet(folder.path).withColumn(key, coalesce(key, null_key_error)), role
    )


def take_in(
    warehouse: Warehouse,
    job: str,
    role: str,
    landing: str,
    apply: Callable[[Transaction, DataFrame], None],
    columns: Sequence[str] = ("*",),
) -> None:
    """Pass the job's unprocessed Parquet files under `<landing>/<role>` to `apply` in micro-batches, then return.

    Only the given bronze `columns` are read. Everything `apply` writes for a batch is committed atomically.
    Progress is checkpointed per landing folder, so a job can be backfilled from one and then consume another. A file
    containing null keys fails every call until it is fixed or removed from the folder.
    """
    spark = warehouse.spark
    folder = landing_folder(spark, landing, role)
    checkpoints = Folder(spark, f"{warehouse.root}/streams")
    stream_id = f"{job}-{role}-{hashlib.sha256(folder.uri().encode()).hexdigest()[:12]}"
    last_batch_key = f"{stream_id}.last_batch"
    if last_batch_key in warehouse.snapshot() and stream_id not in checkpoints:
        raise RuntimeError(
            f"{checkpoints.path}/{stream_id} is gone, so it is unknown which files were taken in"
        )

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            if batch_id > txn.note(last_batch_key, -1):
                apply(txn, rows)
                txn.set_note(last_batch_key, batch_id)

    writer = (
        _read_landing_stream(spark, folder, role)
        .select(*columns)
        .writeStream.foreachBatch(commit_batch)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{checkpoints.path}/{stream_id}"
    ).awaitTermination()


def ingest_with_schema_evolution(
    warehouse: Warehouse,
    job: str,
    role: str,
    landing: str,
    table: str,
    apply: Callable[[Transaction, DataFrame], None],
) -> None:
    """Run `take_in` with schema evolution for a bronze `table`. `apply` must use `append_with_schema_evolution`.

    The stream reads only the key column to discover new files, which are then read with their own schemas.
    Added, dropped and widened columns are recorded in the table's `DeliveryLog`. Files that need a lossy cast are
    quarantined instead of passed to `apply`. The only constraint is that the key stays an integer of at most 64 bits.
    """
    declared_schema = standardize_names(
        empty_frame(warehouse.spark, STREAM_INPUTS[role].schema), role
    ).schema

    def ingest_batch_files(txn: Transaction, keys_df: DataFrame) -> None:
        if table not in txn:
            txn.create(table, declared_schema)
        paths = sorted(
            unquote(path)
            for (path,) in keys_df.select("file_path").distinct().collect()
        )
        for _, raw_df in read_compatible_file_groups(txn.spark, paths):
            rows, evolution = compare_delivery_schema(
                txn.schema(table), raw_df, role, missing_ok=True
            )
            if evolution.changes:
                DeliveryLog(table).enter(txn, rows, evolution)
            if evolution.is_lossless:
                apply(txn, rows.to(evolution.schema))

    take_in(
        warehouse,
        job,
        role,
        landing,
        ingest_batch_files,
        [declared_schema.names[0], "_metadata.file_path"],
    )


def _row_digest(rows: DataFrame) -> Column:
    """Return a 128-bit hash of all columns. xxhash64 skips nulls, so each value is preceded by a null flag."""
    hash_inputs = [
        expr for name in rows.columns for expr in (column(name).isNull(), column(name))
    ]
    return struct(
        *[xxhash64(lit(seed), *hash_inputs).alias(seed) for seed in ("high", "low")]
    ).alias("_digest")


def _find_undelivered_rows(
    archive_df: DataFrame, folder: Folder, delivery_names: list[str]
) -> DataFrame:
    """Return the archived rows not yet delivered, preserving duplicates as `exceptAll` does.

    Only digests are compared, and full rows are fetched only for the missing digests.
    """
    if not delivery_names:
        return archive_df
    delivered_df = archive_df.sparkSession.read.schema(archive_df.schema).parquet(
        *[f"{folder.path}/{name}" for name in delivery_names]
    )
    digest = _row_digest(archive_df)
    signed_counts = archive_df.select(digest, lit(1).alias("_copies")).union(
        delivered_df.select(digest, lit(-1))
    )
    count_diffs = stage(
        signed_counts.groupBy("_digest")
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies != 0")
    )
    min_diff = count_diffs.agg(F.min("_copies")).first()[0]
    if min_diff is None:
        return archive_df.limit(0)
    if min_diff < 0:
        raise ArchiveChanged(
            f"rows delivered to {folder.path} are no longer in the archive; backfill a new warehouse"
        )
    missing_df = skew_join(
        archive_df.select("*", digest), count_diffs, "_digest", "inner"
    ).dropDuplicates(["_digest"])
    return explode_range(stage(missing_df), col("_copies"), "_copy").select(
        *archive_df.columns
    )


def backfill(
    warehouse: Warehouse,
    job: str,
    archived_tables: Mapping[str, DataFrame],
    deliveries: int,
) -> Iterator[tuple[str, int]]:
    """Backfill a streaming job from archived raw tables, using the same ingestion path as live files.

    Each table is delivered in time order to a landing folder in the warehouse. After each delivery, and at least once,
    yields that folder and the number of deliveries remaining. A rerun writes only undelivered rows, whether the last
    run was interrupted or the archive has grown. Raises `ArchiveChanged` if delivered rows are no longer in the archive.
    """
    spark = warehouse.spark
    landing = f"{warehouse.root}/landing/{job}"

    def plan_writes(role: str) -> list[Callable[[], None]]:
        folder = Folder(spark, f"{landing}/{role}")
        time_column = STREAM_INPUTS[role].time
        delivery_names = [
            name for name in folder.names() if name.startswith("backfill-")
        ]
        pending_df = _find_undelivered_rows(
            archived_tables[role], folder, delivery_names
        )
        if delivery_names and pending_df.isEmpty():
            return []
        periods = enumerate(
            period_filters(
                time_column,
                period_boundaries(time_span(pending_df, time_column), deliveries),
            ),
            len(delivery_names),
        )
        return [
            partial(
                folder.write_once,
                f"backfill-{index}",
                pending_df.filter(predicate).write.parquet,
            )
            for index, predicate in periods
        ]

    write_batches = list(
        zip_longest(*map_concurrently(spark, plan_writes, archived_tables))
    ) or [()]
    for num_completed, writes in enumerate(write_batches, 1):
        run_concurrently(spark, *filter(None, writes))
        yield landing, len(write_batches) - num_completed
