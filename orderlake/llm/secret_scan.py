"""Detect and redact credentials using three regex rules and a string randomness model.

All logic is built from row-level column expressions, so a scan is a single pass with no shuffle or Python UDFs.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from orderlake.llm.character_models import RandomnessModel
from orderlake.llm.documents import text_or_empty, select_ids_and_texts
from orderlake.llm.expressions import evaluate_once, prefix_scan

# Secret kind -> (regex, capture group holding the secret, minimum secret length). The group must end the pattern.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
KINDS = [*RULES, RANDOM]

# Candidate strings for the model to score, and the log-likelihood ratio needed to flag one (odds of about 400 to 1).
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
MIN_LOG_RATIO = 6.0
# In a long path or name, ordinary words can outweigh an embedded key, so fall back to scoring each long segment.
_PART_PATTERN = r"[A-Za-z0-9]{16,}"

# Spark locates a code point by scanning from the start of the string, so take substrings from chunks of this size.
_CHUNK_SIZE = 1024


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `length`, `end` and trailing capture group `value` of each leftmost non-overlapping match.

    End offsets are a prefix sum of the match and gap lengths, so the text is searched only twice.
    """

    def to_match_struct(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        return struct(
            value.alias("value"), length(match).alias("length"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        return when(
            size(matches) > 0, zip_with(matches, ends, to_match_struct)
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _scored_spans(
    matches: Column, kind: str, model: RandomnessModel | None = None
) -> Column:
    def to_span(match: Column) -> Column:
        score = (
            model.score(rtrim(match["value"], lit("=")))
            if model
            else lit(None).cast("double")
        )
        return struct(
            (match["end"] - length(match["value"])).alias("start"),
            lit(KINDS.index(kind)).alias("precedence"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            score.alias("log_ratio"),
            (match["end"] - match["length"]).alias("match_start"),
        )

    return transform(matches, to_span)


def _rule_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = RULES[kind]
    spans = _scored_spans(_find_matches(text, pattern, group), kind)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_length)


def _random_spans(text: Column, model: RandomnessModel, min_log_ratio: float) -> Column:
    def score_and_filter(matches: Column) -> Column:
        return F.filter(
            _scored_spans(matches, RANDOM, model),
            lambda span: span["log_ratio"] >= min_log_ratio,
        )

    def scan_parts(match: Column) -> Column:
        def locate_parts(start: Column) -> Column:
            return transform(
                _find_matches(match["value"], _PART_PATTERN),
                lambda part: part.withField("end", start + part["end"]),
            )

        return score_and_filter(
            evaluate_once(match["end"] - length(match["value"]), locate_parts)
        )

    def scan_candidate(match: Column) -> Column:
        return evaluate_once(
            score_and_filter(array(match)),
            lambda spans: when(size(spans) > 0, spans).otherwise(scan_parts(match)),
        )

    return flatten(transform(_find_matches(text, _CANDIDATE_PATTERN), scan_candidate))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end` over sorted spans, with a leading 0."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return the secret spans in a non-null text, sorted by `start` and then in `KINDS` order. See `scan_secrets`."""
    model_spans = _random_spans(text, model, min_log_ratio)

    def drop_redundant_spans(spans: Column) -> Column:
        def null_if_redundant(span: Column, previous_max_end: Column) -> Column:
            return when(
                (span["kind"] != RANDOM) | (span["end"] > previous_max_end),
                span.dropFields("precedence"),
            )

        return F.filter(
            zip_with(spans, _running_max_end(spans), null_if_redundant),
            lambda span: span.isNotNull(),
        )

    return evaluate_once(
        sort_array(concat(*[_rule_spans(text, kind) for kind in RULES], model_spans)),
        drop_redundant_spans,
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind` and 0-based code point offsets `start` and `end`.

    Every `RULES` match produces a span, even if kinds overlap. The model adds a "random" span with a `log_ratio` for
    each run of 16 or more key characters that scores at least `min_log_ratio` and is not contained in another span.
    If a run scores lower, such as a path containing a key, its alphanumeric segments of 16 or more characters are
    scored separately. `match_start` is the start of the full match: the variable name in assignments, else `start`.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows are preserved. Ids are passed
    through, including nulls, and other columns are ignored. An empty corpus returns no rows.
    """
    # Wrap the spans in a generator so they are computed once, however many downstream columns reference them.
    spans = explode(array(secret_spans(col("text"), model, min_log_ratio)))
    return select_ids_and_texts(docs).select("doc_id", spans.alias("spans"))


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first, last = (floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end))
    return substr(
        array_join(F.slice(chunks, first + 1, last - first + 1), ""),
        start % _CHUNK_SIZE + 1,
        end - start,
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with one `marker`, keeping all rows and columns of `docs`.

    Null texts stay null. Otherwise, detection behaves as in `scan_secrets`.
    """
    text = text_or_empty()

    def replace_spans(spans: Column, chunks: Column) -> Column:
        def build_segment(start: Column, previous_max_end: Column) -> Column:
            segment = when(
                start >= previous_max_end,
                concat(
                    _substring_from_chunks(chunks, previous_max_end, start), lit(marker)
                ),
            )
            return when(
                start.isNull(),
                _substring_from_chunks(chunks, previous_max_end, length(text)),
            ).otherwise(segment)

        return array_join(
            zip_with(spans["start"], _running_max_end(spans), build_segment), ""
        )

    def redact_text(spans: Column) -> Column:
        chunks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
        return when(
            size(spans) > 0,
            evaluate_once(chunks_expr, lambda chunks: replace_spans(spans, chunks)),
        ).otherwise(text)

    redacted = evaluate_once(secret_spans(text, model, min_log_ratio), redact_text)
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
