"""A folder of Parquet tables with atomic multi-table commits.

Spark writes every table version to a new folder under `data/`. A small JSON manifest under `commits/`
then lists the current folders, and readers use the latest manifest. A job that fails or is interrupted
before its commit therefore has no visible effect, and no write destroys earlier data.

Threads may modify different tables concurrently, but only one process may write to a warehouse at a time.
"""

import json
import logging
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.operators.frames import Schema, empty_frame
from orderlake.session import rebind_to_session, clone_session
from orderlake.sources.files import Folder
from orderlake.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "partition_label"
_UNPARTITIONED = ""
_COMMIT_LOCK = threading.Lock()
_VERSION_HINT_FILE = "recent-version"
# Scheduled jobs compact a table's recent appends once they exceed this many folders.
MAX_FOLDERS = 64
# Maximum number of partitions a task can write concurrently without sorting its rows.
MAX_OPEN_PARTITIONS = 16


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _new_data_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


class MissingTable(LookupError):
    """Nothing has been committed under this name."""


class CommitConflict(RuntimeError):
    """Another writer committed the same table first."""


class Snapshot:
    """A read-only view of the warehouse as of one commit. Its DataFrames remain valid after later commits."""

    def __init__(self, spark: SparkSession, root: str, entries: dict[str, dict]):
        self.spark = spark
        self.root = root
        self.entries = entries

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def _entry(self, name: str) -> dict:
        if name not in self.entries:
            raise MissingTable(f"{name} is not in the warehouse at {self.root}")
        return self.entries[name]

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def _scan(self, schema: StructType, partitions: Iterable[list[str]]) -> DataFrame:
        paths = [self._path(folder) for folders in partitions for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def tables(self) -> list[str]:
        return sorted(
            name for name, entry in self.entries.items() if "partitions" in entry
        )

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Return a table's data folders, keyed by partition label."""
        return self._entry(name)["partitions"]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        all_partitions = self.partitions(name)
        selected = (
            all_partitions.values()
            if partitions is None
            else [all_partitions.get(label, []) for label in partitions]
        )
        return self._scan(self.schema(name), selected)

    def read_or_empty(self, name: str, schema: Schema) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return self.read(name) if name in self else empty_frame(self.spark, schema)

    def folder(self, name: str) -> str:
        """Return the path to the current version of an export or model."""
        return self._path(self._entry(name)["folder"])

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as the last applied batch ID."""
        return self.entries[name]["note"] if name in self else default


class Transaction(Snapshot):
    """Staged changes that the writing job can read and audit, invisible to other readers until committed."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, dict(base.entries))
        self.base = base

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None,
        rebalance: bool = True,
    ) -> dict[str, list[str]]:
        folder = _new_data_path(name)
        if partition_by is None:
            df.write.parquet(self._path(folder))
            return {_UNPARTITIONED: [folder]}
        labelled_df = df.withColumn(_PARTITION_COLUMN, partition_by)
        if rebalance:
            # Rebalancing avoids small files while still splitting a large partition across many tasks.
            return self._write_labelled(
                folder, labelled_df.hint("rebalance", _PARTITION_COLUMN)
            )
        writer_session = clone_session(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_PARTITIONS + 1)},
        )
        return self._write_labelled(
            folder, rebind_to_session(writer_session, labelled_df)
        )

    def _write_labelled(self, folder: str, df: DataFrame) -> dict[str, list[str]]:
        df.write.partitionBy(_PARTITION_COLUMN).parquet(self._path(folder))
        children = Folder(self.spark, self._path(folder)).names()
        return {
            child.partition("=")[2]: [f"{folder}/{child}"]
            for child in children
            if child.startswith(_PARTITION_COLUMN)
        }

    def _add_folders(self, name: str, folders: list[str]) -> None:
        existing = self.partitions(name)
        if existing.keys() - {_UNPARTITIONED}:
            raise ValueError(f"{name} is partitioned; use replace_partitions")
        partitions = {_UNPARTITIONED: existing.get(_UNPARTITIONED, []) + folders}
        self.entries[name] = {**self.entries[name], "partitions": partitions}

    def _require_same_columns(self, name: str, df: DataFrame) -> None:
        table_schema = self.schema(name).simpleString()
        if table_schema != df.schema.simpleString():
            raise ValueError(
                f"{name} holds {table_schema}, not {df.schema.simpleString()}"
            )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        self.entries[name] = {"schema": schema.jsonValue(), "partitions": {}}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a new version of a table and return it, read back from storage.

        `partition_by` gives each row a partition label (letters, digits and hyphens) for later `replace_partitions`
        calls. If `rebalance` is false, rows are not shuffled first, so each task writes a file per partition it sees.
        """
        self.entries[name] = {
            "schema": df.schema.jsonValue(),
            "partitions": self._write(name, df, partition_by, rebalance),
        }
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, new_columns_ok: bool = False
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return only the appended rows, read back from storage.

        With `new_columns_ok`, the table adopts the schema of `df`, which is then also used to read existing files.
        """
        if name not in self:
            return self.replace(name, df)
        if new_columns_ok:
            self.entries[name] = {**self.entries[name], "schema": df.schema.jsonValue()}
        self._require_same_columns(name, df)
        written = self._write(name, df, None)
        self._add_folders(name, written[_UNPARTITIONED])
        return self._scan(df.schema, written.values())

    def append_routed(self, df: DataFrame, target_table: Column) -> None:
        """Append each row to its existing `target_table` in a single pass. Each table exposes only its own columns."""
        written = self._write_labelled(
            _new_data_path("routed"), df.withColumn(_PARTITION_COLUMN, target_table)
        )
        for name, folders in written.items():
            self._add_folders(name, folders)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column,
        labels: Iterable[str],
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the partitions in `labels` with the rows of `df`. Partitions left empty are dropped."""
        self._require_same_columns(name, df)
        labels = set(labels)
        written = self._write(name, df, partition_by, rebalance)
        if unexpected_labels := written.keys() - labels:
            raise ValueError(
                f"rows of {name} fall outside the replaced partitions: {sorted(unexpected_labels)}"
            )
        unchanged = {
            label: folders
            for label, folders in self.partitions(name).items()
            if label not in labels
        }
        self.entries[name] = {**self.entries[name], "partitions": unchanged | written}
        return self._scan(df.schema, written.values())

    def rewrite_appends(self, name: str, max_folders: int, whole: bool) -> None:
        """Compact a single table. See `Warehouse.compact`."""
        folders = self.partitions(name).get(_UNPARTITIONED, [])
        num_compacted = 0 if whole else self.entries[name].get("settled", 0)
        if len(folders) - num_compacted > max_folders:
            written = self._write(
                name, self._scan(self.schema(name), [folders[num_compacted:]]), None
            )
            partitions = {
                _UNPARTITIONED: folders[:num_compacted] + written[_UNPARTITIONED]
            }
            self.entries[name] = {
                **self.entries[name],
                "partitions": partitions,
                "settled": num_compacted + 1,
            }

    def share(self, name: str, as_name: str) -> None:
        """Create a zero-copy clone of a table's current version under `as_name`."""
        self.entries[as_name] = self._entry(name)

    def new_folder(self, name: str) -> str:
        """Allocate a path for the next version of a non-table artifact, such as a CSV export or a model."""
        self.entries[name] = {"folder": _new_data_path(name)}
        return self.folder(name)

    def set_note(self, name: str, value: Any) -> None:
        self.entries[name] = {"note": value}

    def changed_entries(self) -> dict[str, dict]:
        return {
            name: entry
            for name, entry in self.entries.items()
            if entry != self.base.entries.get(name)
        }


class Warehouse:
    """The tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If `root` is omitted, store tables in a scratch folder for the lifetime of the application."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )
        self._commits = Folder(spark, f"{self.root}/commits")

    def _hinted_version(self) -> int:
        """Return a recent version, listing the commits only if the hint file is missing, partially written or stale."""
        with suppress(Py4JJavaError, ValueError):
            if (
                _VERSION_HINT_FILE in self._commits
                and _commit_file_name(
                    version := int(self._commits.read_text(_VERSION_HINT_FILE))
                )
                in self._commits
            ):
                return version
        return int((self._commits.last_name("*.json") or "0").removesuffix(".json"))

    def _latest(self) -> tuple[int, dict[str, dict]]:
        version = self._hinted_version()
        while _commit_file_name(version + 1) in self._commits:
            version += 1
        return version, (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and is discarded if the block raises."""
        txn = Transaction(self.snapshot())
        yield txn
        changed = txn.changed_entries()
        if not changed:
            return
        with _COMMIT_LOCK:
            version, entries = self._latest()
            if conflicts := [
                name
                for name in changed
                if entries.get(name) != txn.base.entries.get(name)
            ]:
                raise CommitConflict(
                    f"changed by another writer: {', '.join(conflicts)}"
                )
            self._commits.write_text_once(
                _commit_file_name(version + 1), json.dumps(entries | changed)
            )
            self._commits.write_text(_VERSION_HINT_FILE, str(version + 1))
        log.info("commit %d to %s: %s", version + 1, self.root, ", ".join(changed))

    def replace(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Commit `df` as the new version of a table and return it, read back from storage."""
        with self.change() as txn:
            return txn.replace(name, df, partition_by)

    def compact(self, max_folders: int = 1, whole: bool = False) -> list[str]:
        """Merge the folders appended to each table since its last compaction, if there are more than `max_folders`.

        Each row is rewritten only once, unless `whole` requests a full compaction. Returns the compacted table names.
        """
        with self.change() as txn:
            for name in txn.tables():
                txn.rewrite_appends(name, max_folders, whole)
        return sorted(txn.changed_entries())
