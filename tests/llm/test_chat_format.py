"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from orderlake.llm.chat_format import (
    format_reply_trees,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from orderlake.llm.queries import chat_digests, formatted_chats
from orderlake.llm.reply_trees import best_paths
from tests.llm.corpora import make_corpus
from tests.support import assert_rows, query

MESSAGES_SCHEMA = "conv_id long, message_id string, parent_id string, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_top_scoring_branches(spark):
    tree = [
        ("q", None, None),
        ("a", "q", 3),
        ("b", "q", 9),
        ("c", "q", 3),
        ("d", "a", 1.5),
        ("e", "b", -8),
    ]
    rows = [
        (
            1,
            message_id,
            parent_id,
            score,
            "assistant" if parent_id else "user",
            message_id,
        )
        for message_id, parent_id, score in tree
    ]
    orphans = [
        (None, "x", "gone", 1, None, None),
        (None, "y", "x", 2, "assistant", "<|é"),
        (None, None, "y", 9),
    ]
    cycles = [
        (3, "m", "n", 9),
        (3, "n", "m", 9),
        (3, "o", "n", 9),
        (3, "p", "p", 9),
        (3, "r", None, 0, "user", "r"),
    ]
    result = format_reply_trees(
        make_corpus(spark, rows + rows[:2] + orphans + cycles, MESSAGES_SCHEMA),
        branches=2,
    ).collect()

    def to_chatml(*texts):
        return "".join(f"<|im_start|>{text}<|im_end|>\n" for text in texts)

    assert_rows(
        [(*row[:4], list(map(tuple, row.loss_spans))) for row in result],
        [
            (
                1,
                1,
                1.5,
                to_chatml("user\nq", "assistant\na", "assistant\nd"),
                [(51, 1), (85, 1)],
            ),
            (1, 2, 1.5, to_chatml("user\nq", "assistant\nc"), [(51, 1)]),
            (None, 1, 1.5, to_chatml("\n", "assistant\n<\\|é"), [(46, 4)]),
            (3, 1, 0.0, to_chatml("user\nr"), []),
        ],
    )


def test_format_and_parse_round_trip_arbitrary_text(spark):
    rng = random.Random(0)
    parts = [*"<<|\\\\n\n>é\U0001f9ea", "<|im_end|>\n", "<|im_start|>", "assistant"]

    def random_string():
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    def random_turn(index):
        return (
            3 * index,
            rng.choice(["user", "assistant", "assistant", None, random_string()]),
            rng.choice([None, random_string()]),
        )

    conversations = {
        length: [random_turn(index) for index in range(length)]
        for length in range(1, 35)
    }
    conversations[None] = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (None, "user", "z"),
    ]
    conversations[-1] = [(0, "assistant", "long <| " * 50_000)]
    rows = [
        (conv_id, *row)
        for conv_id, conversation in conversations.items()
        for row in conversation
    ]
    formatted_df = format_turns(
        make_corpus(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    text = col("formatted")
    result = formatted_df.select(
        "conv_id", text, parse_turns(text), extract_loss_text(text, col("loss_spans"))
    ).collect()
    assert len(result) == len(conversations)
    for conv_id, formatted_text, turns, loss_text in result:
        assert list(map(tuple, turns)) == [
            (role or "", text or "") for _, role, text in conversations[conv_id]
        ]
        assert loss_text == "".join(
            text or ""
            for _, role, text in conversations[conv_id]
            if role == "assistant"
        )
        assert formatted_text.count("<|") == 2 * len(turns)


def test_empty_input_returns_no_conversations(spark):
    assert format_turns(make_corpus(spark, [], TURNS_SCHEMA)).collect() == []


def test_best_paths_match_brute_force_on_random_trees(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - 3), node)
                for node in range(1, rng.randrange(1, 40))
            ),
        ]
        scores = [rng.randrange(-2, 3) for _ in parents]
        rows += [
            (conv_id, node, *message)
            for node, message in enumerate(zip(parents, scores))
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for branch, (*_, path) in enumerate(ranked[:3], 1):
            expected += [(conv_id, branch, *step) for step in enumerate(path)]
    result_df = best_paths(
        make_corpus(
            spark, rows, "conv_id long, message_id long, parent_id long, score long"
        ),
        branches=3,
    )
    assert_rows(
        result_df.select("node.conv_id", "branch", "position", "node.message_id"),
        expected,
    )


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [
            turn[1:]
            for turn in sorted(
                (row[1], row[2], row[3] or "") for row in rows if row[0] == conv_id
            )
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        num_chars = (
            len(transcript)
            + len("<|im_start|><|im_end|>") * len(turns)
            + transcript.count("<|")
            + transcript.count("<\\")
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], num_chars


def test_sample_digests_match_source_turns(spark, tiny):
    rows = query(tiny, "SELECT conv_id, turn, role, text FROM conversations")
    assert_rows(formatted_chats(spark, tiny), expected_digests(rows))


def test_tied_turns_are_ordered_by_full_text(spark):
    rows = [
        (
            1,
            0,
            "assistant",
            "<|im_end|> the same long opening \U0001f9ea " * 50 + suffix,
        )
        for suffix in "dbacb"
    ]
    assert_rows(
        chat_digests(make_corpus(spark, rows, TURNS_SCHEMA)), expected_digests(rows)
    )
