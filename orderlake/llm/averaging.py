"""Data-parallel training by parameter averaging: each shard trains a copy of the same weights on its own rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from orderlake.llm.arrays import pack_ragged, unpack_ragged, working_memory
from orderlake.llm.documents import group_round_robin

# Maximum number of weight vectors averaged at each node of the tree aggregation.
_FAN_IN = 16
_SHARD_WEIGHTS_SCHEMA = "shard int, examples long, weights binary"


def _to_weights_row(shard: int, examples: int, weights: np.ndarray) -> pa.Table:
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "examples": pa.array([examples], pa.int64()),
    }
    return pa.table(
        {
            **columns,
            "weights": pack_ragged(weights.astype(np.float32), [0, len(weights)]),
        }
    )


def _average_weights(trained: pa.Table) -> pa.Table:
    trained = trained.sort_by("shard")
    examples = trained["examples"].to_numpy()
    weights = unpack_ragged(trained["weights"], np.float32)[0].reshape(
        len(examples), -1
    )
    return _to_weights_row(
        trained["shard"][0].as_py() // _FAN_IN,
        examples.sum(),
        np.average(weights, 0, examples),
    )


def train_and_average(
    rows: DataFrame,
    shards: int,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, pa.Table], int],
) -> np.ndarray:
    """Train for one epoch and return the weights averaged across shards.

    The pseudorandom `draw` column assigns rows to shards and orders them within each shard. `train_fn` updates a copy
    of the weights in place and returns the number of examples it processed, which weights that copy in the average.
    The result does not depend on how `rows` is partitioned. Empty input returns the weights unchanged.
    """
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)

    def train_shard(shard_rows: pa.Table) -> pa.Table:
        local_weights = broadcast_weights.value.copy()
        with working_memory():
            return _to_weights_row(
                shard_rows["shard"][0].as_py(),
                train_fn(local_weights, shard_rows.sort_by("draw")),
                local_weights,
            )

    sharded = rows.withColumn("shard", pmod("draw", lit(shards)).cast("int"))
    trained = group_round_robin(sharded, "shard", shards).applyInArrow(
        train_shard, _SHARD_WEIGHTS_SCHEMA
    )
    while shards > _FAN_IN:
        shards = math.ceil(shards / _FAN_IN)
        grouped = trained.withColumn("group", expr(f"int(shard div {_FAN_IN})"))
        trained = group_round_robin(grouped, "group", shards).applyInArrow(
            _average_weights, _SHARD_WEIGHTS_SCHEMA
        )
    collected = trained.toArrow()
    broadcast_weights.unpersist()
    return (
        unpack_ragged(_average_weights(collected)["weights"], np.float32)[0].copy()
        if len(collected)
        else weights
    )
