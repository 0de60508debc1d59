"""Assign blocks from multiple streams to equal-sized shards, simulating a global shuffle using only block counts.

The root of a binary tree holds each stream's block quota. Each node splits its shard range in half and samples the
number of blocks per stream for its left child from the multivariate hypergeometric distribution. Quotas and shard
sizes are met exactly. All randomness is derived from hashes, so recomputing any node is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# Outcomes more than this many standard deviations from the mean have probabilities below the hash's resolution.
_REACH = 12
# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_STRIDE = 2**61 - 1
_LEVELS_PER_SHUFFLE = 8


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many `successes` appear in `draws` from a `population` without replacement, deterministic in `seed`.

    Uses the Gumbel-max trick, computing each outcome's log probability incrementally from the previous one.
    """
    mean = draws * (successes / greatest(population, lit(1)))
    radius = _REACH * (sqrt(mean) + 2)
    lower_bound = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper_bound = least(draws, successes, ceil(mean + radius))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("n"))
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, n: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, n), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (successes - n)
            / (n + 1)
            * ((draws - n) / (population - successes - draws + n + 1))
        )
        candidate = make_state(
            acc["log_chance"] + log(pmf_ratio),
            acc["log_chance"] - log(-log(uniform)),
            n,
        )
        return candidate.withField("best", greatest(candidate["best"], acc["best"]))

    initial_state = make_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["n"]


def _left_shares(total: Column, n_left: Column, seed: int) -> Column:
    """Sample the left child's block count for each of a node's `parts`, conditional on the preceding samples."""

    def make_state(population: Column, draws: Column, shares: Column) -> Column:
        return struct(
            population.alias("rest"), draws.alias("missing"), shares.alias("shares")
        )

    def update_state(acc: Column, part: Column) -> Column:
        population = acc["rest"]
        draws = acc["missing"]
        shares = acc["shares"]
        share = hypergeometric(
            population,
            part["count"],
            draws,
            xxhash64(lit(seed), "low", "high", part["stream"]),
        )
        # The share is referenced twice; wrap it in an array so the sampling expression is evaluated only once.
        boxed = array(share)
        return transform(
            boxed,
            lambda n: make_state(
                population - part["count"], draws - n, array_append(shares, n)
            ),
        )[0]

    return aggregate(
        "parts", make_state(total, n_left, array().cast("array<long>")), update_state
    )["shares"]


def _split_nodes(nodes: DataFrame, n_blocks: int, shards: int, seed: int) -> DataFrame:
    def block_offset(shard_col: str) -> Column:
        return expr(f"{shard_col} * {n_blocks}L div {shards}")

    def make_child(low_col: str, high_col: str, parts: Column) -> Column:
        non_empty = F.filter(parts, lambda part: part["count"] > 0)
        return struct(
            col(low_col).alias("low"),
            col(high_col).alias("high"),
            non_empty.alias("parts"),
        )

    def get_remainder(part: Column, n: Column) -> Column:
        return part.withField("first", part["first"] + n).withField(
            "count", part["count"] - n
        )

    total = block_offset("high") - block_offset("low")
    n_left = block_offset("middle") - block_offset("low")
    with_midpoint = nodes.withColumn("middle", expr("(low + high) div 2"))
    with_shares = with_midpoint.withColumn(
        "shares", explode(array(_left_shares(total, n_left, seed)))
    )
    left = make_child(
        "low",
        "middle",
        zip_with("parts", "shares", lambda part, n: part.withField("count", n)),
    )
    right = make_child("middle", "high", zip_with("parts", "shares", get_remainder))
    return with_shares.select(inline(array(left, right))).filter("low < high")


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return the `shard` for each `block` of each `stream`. A stream's blocks are numbered from 0 to `quota` - 1.

    Shard sizes differ by at most one block. Each tree node is a single row with one entry per stream, so this scales
    to thousands of streams, not millions.
    """
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    zero = lit(0).cast("long")
    part = struct("stream", "quota", zero.alias("first"), col("quota").alias("count"))
    root = quotas.filter("quota > 0").agg(sort_array(collect_list(part)).alias("parts"))
    nodes = root.withColumns({"low": zero, "high": zero + shards})
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, n_blocks, shards, seed)
        nodes = (
            nodes
            if level % _LEVELS_PER_SHUFFLE
            else nodes.repartition(2**_LEVELS_PER_SHUFFLE, "low")
        )
    # Shards own disjoint index ranges in a permutation of each stream's blocks.
    parts = nodes.select(col("low").cast("int").alias("shard"), inline("parts"))
    positions = parts.withColumn(
        "place", explode(sequence("first", expr("first + count - 1")))
    )
    block = pmod(
        col("place").cast("decimal(18,0)") * _STRIDE + xxhash64("stream", lit(seed)),
        "quota",
    )
    return positions.select("stream", block.cast("long").alias("block"), "shard")
