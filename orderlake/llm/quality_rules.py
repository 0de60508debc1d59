"""Filter texts using fixed thresholds on length, repetition and model-predicted quality."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from orderlake.llm.arrays import (
    row_sums,
    offsets_to_row_indices,
    run_length_offsets,
    slice_task_batches,
)
from orderlake.llm.documents import wrap_rows, text_or_empty, select_ids_and_texts
from orderlake.llm.quality_model import QualityModel, probabilities
from orderlake.llm.words import (
    Words,
    combine,
    window_coverage_mask,
    span_fingerprints,
    window_fingerprints,
    window_starts,
)

# Characters typical of leftover markup and spam.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds. A text must meet all three to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = window_starts(words.offsets, _REPEAT_WINDOW)
    window_keys = combine(
        offsets_to_row_indices(offsets),
        window_fingerprints(words.fingerprints(), _REPEAT_WINDOW)[starts],
    )
    order = np.argsort(window_keys)
    counts = np.diff(run_length_offsets(window_keys[order]))
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    return row_sums(
        window_coverage_mask(repeated_starts, _REPEAT_WINDOW, len(words.starts)),
        words.offsets,
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    line_boundaries = np.append(0, ends + 1)
    has_word = np.diff(np.searchsorted(words.starts, line_boundaries)) > 0
    starts = line_boundaries[:-1][has_word]
    ends = ends[has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    _, first_indices = np.unique(
        combine(
            offsets_to_row_indices(offsets), span_fingerprints(words.data, starts, ends)
        ),
        return_index=True,
    )
    return np.diff(offsets) - np.diff(np.searchsorted(np.sort(first_indices), offsets))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    # Multi-byte characters only occur inside words.
    extra_bytes = pc.subtract(pc.binary_length(texts), pc.utf8_length(texts)).to_numpy()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(words.ends - words.starts, words.offsets) - extra_bytes,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[words.data]), words.text_offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_signals(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.weights, model.bias))

    @arrow_udf(_SIGNALS_SCHEMA)
    def signals_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_task_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            columns = {
                **_compute_text_counts(batch["text"]),
                "probability": probabilities(batch["text"], *broadcast_model.value),
            }
            yield pa.record_batch(columns).to_struct_array()

    # Mark the UDF as nondeterministic so Spark evaluates it once instead of once per reference to its result.
    return signals_udf.asNondeterministic()(text_or_empty())


def _with_quality_flags(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds
) -> DataFrame:
    signals_df = wrap_rows(
        docs, signals=_compute_signals(docs.sparkSession, model)
    ).select("row", "signals.*")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    meets_thresholds = ~base_failed & (col("probability") >= thresholds.min_probability)
    return signals_df.withColumns(
        {"base_failed": base_failed, "kept": meets_thresholds}
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality signals and pass/fail flags from each row's full text, without a shuffle.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of `#*$%&|<>` characters
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: number of words covered by a three-word window that occurs more than once in the text
    - `base_failed`: the text has too few words or too many repeated words
    - `kept`: `base_failed` is false and the model's `probability` meets the threshold

    Null and empty texts have no words and therefore fail. Rows are evaluated independently, regardless of id or text
    length, and other columns are ignored. An empty corpus returns no rows.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged_df = _with_quality_flags(select_ids_and_texts(docs), model, thresholds)
    return flagged_df.select(
        "row.doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that `assess_quality` flags as `kept`, with all columns unchanged."""
    return _with_quality_flags(docs, model, thresholds).filter("kept").select("row.*")
