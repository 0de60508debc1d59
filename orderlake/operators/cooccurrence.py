"""Exact co-occurrence counts for item pairs that meet a minimum support (number of shared baskets).

Generating all pairs in a basket is quadratic in its size. However, a pair that shares t baskets still shares one
after any t - 1 are excluded. Each item therefore defers its t - 1 largest baskets, and two items are not paired in
a basket that both have deferred. Those baskets are counted afterwards by intersecting the two short deferred
lists. The t - 1 largest baskets overall generate no pairs, and no qualifying pair is lost. This is the
prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.operators.ordered import top_per_group
from orderlake.sources.scratch import stage, materialize_for_size_estimate

# Baskets up to this size are processed whole. Larger ones are deferred or split into blocks of this size.
BLOCK_SIZE = 32


def _frequent_members(items: DataFrame, min_support: int, block_size: int) -> DataFrame:
    """Keep rows whose item meets `min_support`, and list each item's deferred baskets in the `aside` column."""
    large_baskets = (
        items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_size)
    )
    large_basket_items = skew_join(
        items, materialize_for_size_estimate(large_baskets), "basket", "inner"
    )
    largest = top_per_group(
        large_basket_items,
        "item",
        [desc("size"), "basket"],
        min_support - 1,
        "position",
    )
    deferred = largest.groupBy("item").agg(collect_list("basket").alias("aside"))
    frequent_items = (
        items.groupBy("item").count().filter(col("count") >= min_support).select("item")
    )
    return skew_join(
        items, join_on_keys(frequent_items, deferred, "item", "left"), "item", "inner"
    ).withColumn(
        "is_aside", coalesce(array_contains("aside", col("basket")), lit(False))
    )


def _candidate_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per item pair and shared basket, excluding baskets that both items have deferred.

    The self-join key is salted with a block number to distribute large baskets across tasks.
    """
    baskets = items.groupBy("basket").agg(
        count("*").alias("size"),
        ceil(count_if(~col("is_aside")) / block_size).alias("blocks"),
    )
    large = baskets.filter(col("size") > block_size).drop("size")
    sized = (
        skew_join(items, materialize_for_size_estimate(large), "basket")
        .fillna({"blocks": 1})
        .filter("blocks > 0")
    )
    salted = (
        sized.filter("NOT is_aside")
        .withColumn("block", pmod(xxhash64("item"), "blocks"))
        .alias("one")
    )
    replicated = sized.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    ).alias("other")
    pairs = (
        salted.hint("merge")
        .join(replicated, ["basket", "block"])
        .filter("other.is_aside OR one.item < other.item")
    )
    return pairs.select(
        least("one.item", "other.item").alias("item_a"),
        greatest("one.item", "other.item").alias("item_b"),
        coalesce(array_size(array_intersect("one.aside", "other.aside")), lit(0)).alias(
            "shared_aside"
        ),
    )


def frequent_pairs(
    items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose `shared` basket count is at least `min_support`.

    `items` must contain distinct (`basket`, `item`) rows. It is read several times, so it should be materialized.
    """
    candidates = _candidate_pairs(
        stage(_frequent_members(items, min_support, block_size)), block_size
    )
    pairs = candidates.groupBy("item_a", "item_b").agg(
        (count("*") + F.max("shared_aside")).alias("shared")
    )
    return pairs.filter(col("shared") >= min_support)
