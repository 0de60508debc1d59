"""DataFrame size estimates from query plan statistics. None of these functions triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Session config for the target rows per task in operations that hold all their rows in memory.
TASK_ROWS_SETTING = "spark.orderlake.rowsPerTask"
_DEFAULT_TASK_ROWS = 250_000


def input_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk size of the inputs of `df` from file statistics, or None if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return total_bytes if total_bytes < 2**63 - 1 else None


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's auto-broadcast threshold."""
    size_bytes = input_bytes(df)
    return (
        size_bytes is not None
        and size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate qualifies `df` for a broadcast at planning time."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to hold in memory at once."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
