"""Select the top N of many candidates by their total weight across a few lists.

A join would shuffle one row per candidate and list. Instead, candidates are shuffled as arrays: each array is sent to
the buckets of its lists for lookup, and the matched weights are regrouped by request and summed. Long lists are
sharded by item and frequently requested lists are replicated, so bucket size stays bounded as the data grows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from orderlake.operators.frames import group_by_bucket
from orderlake.operators.joins import skew_join
from orderlake.operators.sizes import rows_per_task
from orderlake.sources.scratch import stage

# Approximate number of array items that use as much memory as one row.
_ITEMS_PER_ROW = 4


def _hash_mod(count: str, value: Column | str) -> Column:
    return pmod(xxhash64(value), col(count))


def _split_by_shard(
    rows: DataFrame, large_lists: DataFrame, array_col: str, field: str | None = None
) -> DataFrame:
    """Add each list's replica count (`copies`) and split `array_col` into one row per item shard (`shelf`)."""

    def get_shard(element: Column) -> Column:
        return _hash_mod("shelves", element[field] if field else element)

    joined = rows.join(broadcast(large_lists), "list", "left").fillna(
        1, ["shelves", "copies"]
    )
    is_sharded = col("shelves") > 1
    shards = when(
        is_sharded, array_distinct(transform(array_col, get_shard))
    ).otherwise(array(lit(0)))
    shard_items = when(
        is_sharded, F.filter(array_col, lambda x: get_shard(x) == col("shelf"))
    ).otherwise(col(array_col))
    return joined.withColumn("shelf", explode(shards)).withColumn(
        array_col, shard_items
    )


def _lookup_weights(
    asked: DataFrame, entries: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Filter the `items` of each row in `asked` to those present in its list, and add their `weights`."""

    def lookup_bucket(requests: pa.Table, list_entries: pa.Table) -> pa.Table:
        flat = {
            name: list_entries[name].combine_chunks().flatten()
            for name in ("items", "weights")
        }
        lists = pc.unique(list_entries["list"])
        items = pc.unique(flat["items"])

        def encode_pairs(table: pa.Table) -> tuple[pa.Array, pa.Array]:
            arrays = table["items"].combine_chunks()
            row_indices = arrays.value_parent_indices()
            base_ids = pc.multiply(
                pc.index_in(table["list"].combine_chunks(), lists).cast("int64"),
                len(items),
            )
            return row_indices, pc.add(
                base_ids.take(row_indices), pc.index_in(arrays.flatten(), items)
            )

        row_indices, pair_ids = encode_pairs(requests)
        match_indices = pc.index_in(pair_ids, encode_pairs(list_entries)[1])
        offsets = np.searchsorted(
            row_indices.filter(match_indices.is_valid()).to_numpy(),
            np.arange(len(requests) + 1),
        )
        matched = {
            name: pa.ListArray.from_arrays(
                offsets, values.take(match_indices.drop_null())
            )
            for name, values in flat.items()
        }
        return pa.table({key: requests[key], "request": requests["request"], **matched})

    schema = (
        StructType().add(key, asked.schema[key].dataType).add("request", LongType())
    )
    schema.add("items", ArrayType(asked.schema["items"].dataType.elementType)).add(
        "weights", ArrayType(LongType())
    )
    left, right = (
        group_by_bucket(df, buckets, "list", "shelf", "copy") for df in (asked, entries)
    )
    return left.cogroup(right).applyInArrow(lookup_bucket, schema)


def _top_scores(matches: DataFrame, key: str, limit: int, buckets: int) -> DataFrame:
    def score_bucket(bucket: pa.Table) -> pa.Table:
        _, first_rows, inverse = np.unique(
            bucket["request"].to_numpy(), return_index=True, return_inverse=True
        )
        items, weights = (
            bucket[name].combine_chunks() for name in ("items", "weights")
        )
        row_indices = first_rows[inverse][items.value_parent_indices().to_numpy()]
        flat = pa.table(
            {"row": row_indices, "item": items.flatten(), "weight": weights.flatten()}
        )
        sum_agg = ("weight", "sum", pc.ScalarAggregateOptions(skip_nulls=False))
        sums = (
            flat.group_by(["row", "item"], use_threads=False)
            .aggregate([sum_agg])
            .drop_null()
        )
        ranked = sums.sort_by(
            [("row", "ascending"), ("weight_sum", "descending"), ("item", "ascending")]
        )
        row_indices = ranked["row"].to_numpy()
        top_n = ranked.filter(
            np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
            < limit
        )
        return pa.table(
            {
                key: bucket[key].take(top_n["row"]),
                "item": top_n["item"],
                "score": top_n["weight_sum"],
            }
        )

    schema = StructType([matches.schema[key]]).add(
        "item", matches.schema["items"].dataType.elementType
    )
    return group_by_bucket(matches, buckets, "request").applyInArrow(
        score_bucket, schema.add("score", LongType())
    )


def best_candidates(
    requests: DataFrame, lists: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return the top `limit` items per request as rows of `key`, `item` and `score`. Ties go to the smaller item.

    Each request has an array of distinct `items` and an array of distinct list names in `lists`. The `lists`
    DataFrame should be materialized. It has a `list` name and an array of `entries`, each with an `item` and an integer
    `weight`. A list may span many rows, but its items must be unique. An item's score is the sum of its weights in the
    request's lists. Items that appear in none of those lists, or have a null weight in any, are excluded. Items and
    list names must not be null.
    """
    items_per_shard = rows_per_task(requests.sparkSession)
    items_per_bucket = items_per_shard * _ITEMS_PER_ROW
    requests = stage(
        requests.withColumns(
            {"request": monotonically_increasing_id(), "asked": size("items")}
        )
    )
    list_requests = requests.withColumn("list", explode("lists"))
    lengths = lists.groupBy("list").agg(F.sum(size("entries.weight")).alias("length"))
    sizes = (
        list_requests.groupBy("list")
        .agg(F.sum("asked").alias("asked"))
        .join(lengths, "list")
    )
    num_shards = greatest(ceil(col("length") / items_per_shard), lit(1))
    num_replicas = floor(col("asked") / num_shards / items_per_bucket) + 1
    sizes = stage(sizes.withColumns({"shelves": num_shards, "copies": num_replicas}))
    total_items = sizes.agg(
        F.sum(col("asked") + col("length") * col("copies"))
    ).first()[0]
    buckets = math.ceil((total_items or 1) / items_per_bucket)

    large_lists = sizes.filter("shelves > 1 OR copies > 1").select(
        "list", "shelves", "copies"
    )
    sharded_requests = _split_by_shard(list_requests, large_lists, "items").select(
        "list",
        "shelf",
        _hash_mod("copies", "request").alias("copy"),
        key,
        "request",
        "items",
    )
    replica_id = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    entries = _split_by_shard(
        skew_join(lists, sizes.select("list"), "list", "semi"),
        large_lists,
        "entries",
        "item",
    ).select(
        "list",
        "shelf",
        replica_id,
        col("entries.item").alias("items"),
        col("entries.weight").alias("weights"),
    )
    return _top_scores(
        _lookup_weights(sharded_requests, entries, key, buckets), key, limit, buckets
    )
