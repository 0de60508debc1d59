"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Spark counts the transitions in labelled samples. The log-likelihood ratios of the two chains form a fixed-size
lookup table that is embedded as a literal in a column expression, so scoring needs neither a join nor a Python UDF.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    instr,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from orderlake.llm.expressions import evaluate_once

# The alphabet, grouped by character class. Symbol 0 represents both unknown characters and the start state.
_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
]
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CLASS_BY_SYMBOL = [
    -1,
    *(
        class_id
        for class_id, characters in enumerate(_CHARACTER_CLASSES)
        for _ in characters
    ),
]
_NUM_SYMBOLS = len(_CLASS_BY_SYMBOL)
# Interpolation weight of the class-level transition probability, which smooths bigrams unseen in training.
_CLASS_SHARE = 0.15
# Strings are split into characters one chunk at a time, since an embedded file can be a multi-megabyte string.
_CHUNK_LENGTH = 1024


def _split_into_chunks(text: Column) -> Column:
    """Split a string into chunks, each prefixed with the preceding character (a space for the first chunk)."""
    chunk_pattern = f"(?s)(?=(.{{2,{_CHUNK_LENGTH + 1}}}+)).{{1,{_CHUNK_LENGTH}}}+"
    return regexp_extract_all(concat(lit(" "), text), lit(chunk_pattern), 1)


def _transition_indices(chunk: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def to_indices(symbols: Column) -> Column:
        return transform(
            F.slice(symbols, 2, _CHUNK_LENGTH),
            lambda symbol, i: symbols[i] * _NUM_SYMBOLS + symbol,
        )

    return evaluate_once(
        transform(split(chunk, ""), lambda character: instr(lit(_ALPHABET), character)),
        to_indices,
    )


def _log_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return the smoothed log probability of each transition. With no counts, all classes are equally likely."""
    symbol_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    class_sizes = Counter(_CLASS_BY_SYMBOL)
    for index, count in counts.items():
        prev_symbol, next_symbol = divmod(index, _NUM_SYMBOLS)
        symbol_totals[prev_symbol] += count
        class_totals[_CLASS_BY_SYMBOL[prev_symbol]] += count
        class_transitions[
            _CLASS_BY_SYMBOL[prev_symbol], _CLASS_BY_SYMBOL[next_symbol]
        ] += count

    def log_probability(index: int) -> float:
        prev_symbol, next_symbol = divmod(index, _NUM_SYMBOLS)
        prev_class = _CLASS_BY_SYMBOL[prev_symbol]
        next_class = _CLASS_BY_SYMBOL[next_symbol]
        class_prob = (
            (class_transitions[prev_class, next_class] + 1)
            / (class_totals[prev_class] + len(class_sizes))
            / class_sizes[next_class]
        )
        symbol_prob = (counts.get(index, 0) + class_prob) / (
            symbol_totals[prev_symbol] + 1
        )
        return math.log(_CLASS_SHARE * class_prob + (1 - _CLASS_SHARE) * symbol_prob)

    return list(map(log_probability, range(_NUM_SYMBOLS**2)))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character bigrams in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the natural log of a string's likelihood ratio: 0 for an empty string and null for null input."""
        lookup_table = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def add_chunk_score(acc: Column, chunk: Column) -> Column:
            return aggregate(
                _transition_indices(chunk),
                acc,
                lambda total, index: total + lookup_table[index],
            )

        return aggregate(_split_into_chunks(text), lit(0.0), add_chunk_score)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the `sample` and `is_random` columns.

    Rows with a null in either column are skipped. Empty input yields a model that scores every string as 0.
    """
    chunks = samples.dropna(subset="is_random").select(
        "is_random", explode(_split_into_chunks(col("sample"))).alias("piece")
    )
    transitions = chunks.select("is_random", explode(_transition_indices(col("piece"))))
    counts = {True: {}, False: {}}
    for is_random, index, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random][index] = count
    log_prob_pairs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(
            round(random_log_prob - identifier_log_prob, 4)
            for random_log_prob, identifier_log_prob in log_prob_pairs
        )
    )
