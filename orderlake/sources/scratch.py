"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.sizes import is_small
from orderlake.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="orderlake-")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _local_scratch_root()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return Folder(spark, _get_scratch_root(spark)).create_temporary_child(
        f"orderlake-{label}"
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and read it back.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Unlike an RDD checkpoint,
    it is compressed, supports column pruning, and gives the optimizer accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Stage a result that is likely much smaller than its input before joining it to a large table.

    Spark estimates the output of a filter or aggregate to be as large as its input. Without staging, it would
    shuffle the large table before discovering that this side could have been broadcast.
    """
    return df if is_small(df) else stage(df)
