"""Find the highest-scoring root-to-leaf paths in reply trees, using binary lifting with self-joins.

For each message with enough ancestors, level k stores the total score of the 2^k messages from it towards the root,
and the next ancestor. Self-joining a level produces the next one, so the number of joins is logarithmic in the depth,
and no row ever holds an entire path or all replies to a message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, struct

from orderlake.operators.joins import skew_join
from orderlake.operators.ordered import top_per_group
from orderlake.sources.scratch import stage


def message_key(id_column: str = "message_id") -> Column:
    """Build a composite join key of conversation id and message id. The struct makes joins null-safe on `conv_id`."""
    return struct("conv_id", col(id_column).alias("message_id"))


def _build_ancestor_levels(messages: DataFrame) -> dict[int, DataFrame]:
    """Return levels by jump size, largest first: each `node`, its ancestor `above`, and the jump's score `gain`."""
    grouped = messages.dropna(subset="message_id").groupBy("conv_id", "message_id")
    edges = grouped.agg(
        F.min("parent_id").alias("parent_id"),
        expr("coalesce(double(max(score)), 0D) AS gain"),
    )
    level = stage(
        edges.select(
            message_key().alias("node"), message_key("parent_id").alias("above"), "gain"
        )
    )
    max_conversation_size = (
        level.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    )
    levels = {1: level}
    while (
        jump_size := 2 * max(levels)
    ) <= max_conversation_size and not level.isEmpty():
        joined = skew_join(
            level, level.toDF("above", "further", "more"), "above", "inner"
        )
        levels[jump_size] = level = stage(
            joined.selectExpr("node", "further AS above", "gain + more AS gain")
        )
    return dict(reversed(levels.items()))


def _measure_paths(levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the `depth` and `total` score of the path to each `leaf`. AQE handles skew on common ancestors."""
    leaves = levels[1].join(
        levels[1].selectExpr("above AS node").distinct(), "node", "anti"
    )
    paths = leaves.selectExpr("node AS leaf", "node", "0L AS depth", "0D AS total")
    for jump_size, level in levels.items():
        paths = paths.join(level, "node", "left").selectExpr(
            "leaf",
            "coalesce(above, node) AS node",
            f"depth + IF(above IS NULL, 0, {jump_size}) AS depth",
            "total + coalesce(gain, 0) AS total",
        )
    # Drop paths that have not moved past a root by now, since they lead into a cycle.
    return paths.join(levels[1], "node", "anti")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top `branches` paths: `node`, `branch`, `score` and `position`.

    `messages` must have `conv_id`, `message_id`, `parent_id` and `score`. Paths are ranked by highest mean score, then
    greatest length, then lowest leaf id, and `branch` is the 1-based rank. Null scores count as 0. A message with a
    null or missing parent is a root. Messages with a null id, in a cycle or descended from one are excluded. Duplicate
    ids are merged using the minimum parent id and the maximum score.
    """
    levels = _build_ancestor_levels(messages)
    paths = _measure_paths(levels).selectExpr(
        "leaf.conv_id", "leaf", "depth", "total / depth AS score"
    )
    top_paths = top_per_group(
        paths, "conv_id", [desc("score"), desc("depth"), "leaf"], branches, "branch"
    )
    path_nodes = stage(
        top_paths.selectExpr("leaf AS node", "branch", "score", "depth - 1 AS position")
    )
    for jump_size, level in levels.items():
        ancestor = struct(
            col("above").alias("node"), (col("position") - jump_size).alias("position")
        )
        node_and_ancestor = inline(array(struct("node", "position"), ancestor))
        path_nodes = (
            path_nodes.join(level, "node", "left")
            .select("branch", "score", node_and_ancestor)
            .filter("position >= 0")
        )
    return stage(path_nodes)
