"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = [
    "row",
    "key",
    "block",
    "place",
    "count",
    "size",
    "kept",
    "signals",
    "draw",
    "rank",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, duplicate ids and duplicate rows."""
    passage = random_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "  Two\n\nWORDS \n"),
        (
            6,
            "Ünï code  spaces \x85 \x1c 漢字 \U0001f9ea \x00 it's <|endoftext|>  <s> ▁x　 y é z",
        ),
        (7, random_text(2, 30_000)),
        (8, "x" * 20_000),
        (9, passage),
        (9, passage),
        (9, random_text(3, 70)),
        (None, passage),
        (None, random_text(4, 55)),
        (None, None),
        (-(2**62), "again " * 80),
        (2**62, passage.upper()),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from the rows, with extra columns that expose column name collisions."""
    extra_columns = {name: create_map(lit(name), lit(1)) for name in CLASHING_NAMES}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)
