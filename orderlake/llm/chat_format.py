"""Serialize conversations to ChatML strings with a loss mask, and parse them back.

A turn consists of `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Roles and texts are escaped
by inserting a backslash after every `<` that is followed by `|` or a backslash. This prevents content from injecting
a turn marker, and is reversed by removing one backslash after each `<`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    length,
    lit,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.documents import text_or_empty
from orderlake.llm.reply_trees import best_paths, message_key
from orderlake.operators.joins import skew_join
from orderlake.operators.ordered import top_per_group
from orderlake.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (old, new) pairs, applied in order. Roles also need newlines escaped, since a newline terminates the role.
_TEXT_ESCAPES = [("<\\", "<\\\\"), ("<|", "<\\|")]
_LINE_FEED_ESCAPE = ("\n", "<\\n")


def _replace(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column) -> Column:
    return _replace(text, [_LINE_FEED_ESCAPE[::-1], ("<\\", "<")])


def _get_escaped_messages(messages: DataFrame, key: Column) -> DataFrame:
    """Escape roles and texts, then deduplicate by key, keeping the first row in (role, text) order."""
    role = _replace(text_or_empty("role"), [*_TEXT_ESCAPES, _LINE_FEED_ESCAPE])
    escaped = messages.select(
        key.alias("key"),
        role.alias("role"),
        _replace(text_or_empty(), _TEXT_ESCAPES).alias("text"),
    )
    return top_per_group(escaped, "key", ["role", "text"], 1, "place").drop("place")


def _format_conversations(
    paths: DataFrame, messages: DataFrame, key: Column, trained_role: str
) -> DataFrame:
    # Match the join key's type exactly to avoid an extra shuffle of the texts.
    contents = _get_escaped_messages(messages, key.cast(paths.schema["key"].dataType))
    turns = paths.join(contents, "key").select(
        "node.conv_id", "branch", "score", "position", "role", "text"
    )
    turn = concat(lit(TURN_START), "role", lit("\n"), "text", lit(TURN_END))
    text_end = F.sum(length(turn)).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    ) - len(TURN_END)
    span = struct(
        (text_end - length("text")).alias("start"),
        length("text").cast("long").alias("length"),
    )
    with_spans = turns.withColumn("span", when(col("role") == trained_role, span))
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    return with_spans.groupBy("conv_id", "branch").agg(
        F.max("score").alias("score"),
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the best root-to-leaf paths of each reply tree as separate conversations.

    `messages` must have `role` and `text` in addition to the columns required by `best_paths`, which selects the
    paths. Each output row has `conv_id`, `branch`, `score`, the `formatted` text and `loss_spans`: the 0-based start
    and length, in code points, of each `trained_role` text. Only texts on the selected paths are aggregated.

    Null roles and texts are treated as empty strings, and texts are never truncated. Rows with a null `conv_id` form
    one conversation. For duplicate IDs, the first row in (role, text) order is kept. Other columns are ignored, and
    empty input yields an empty result.
    """
    paths = best_paths(
        messages.select("conv_id", "message_id", "parent_id", "score"), branches
    )
    return _format_conversations(
        paths.withColumn("key", col("node")), messages, message_key(), trained_role
    )


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format a log of `conv_id`, `turn`, `role` and `text`, treating each row as a reply to the previous one.

    Every row becomes a turn, including duplicates. Null `turn` values sort last, and ties are broken by role and then
    by the full text. Otherwise behaves like `format_reply_trees`.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    key = struct("conv_id", "turn", role, xxhash64(text).alias("text_hash"))
    keyed_turns = turns.select(
        "conv_id",
        xxhash64("conv_id", "turn", role).alias("slot"),
        key.alias("key"),
        text,
    )
    # The sort only needs the text to break ties between rows with the same conversation, turn and role.
    ties = stage(keyed_turns.groupBy("slot").count().filter("count > 1"))
    sort_keys = skew_join(keyed_turns, ties, "slot").withColumn(
        "text", when(col("count") > 1, col("text"))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("key.turn"), "key.role", "text"
    )
    numbered_turns = stage(
        sort_keys.select(
            "conv_id", "key", row_number().over(turn_window).alias("message_id")
        )
    )
    paths = best_paths(
        numbered_turns.selectExpr("*", "message_id - 1 AS parent_id", "0 AS score")
    )
    keyed_paths = paths.join(
        numbered_turns.select(message_key().alias("node"), "key"), "node"
    )
    return _format_conversations(keyed_paths, turns, key, trained_role)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, f"\\Q{TURN_END}\\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate all text covered by the loss mask."""
    texts = transform(
        loss_spans,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of formatted conversations, for validation against the source turns."""
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed = conversations.withColumns(
        {"turns": parse_turns(formatted), "loss": extract_loss_text(formatted, spans)}
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
