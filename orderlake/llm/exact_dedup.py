"""Two-pass exact text deduplication that shuffles only the candidate duplicates.

The first pass builds a Bloom filter of possibly duplicated text hashes. In the second, rows that miss the filter are
guaranteed unique and skip the shuffle. The rest are grouped by SHA-256, with map-side reduction in each task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, sha2, unhex, xxhash64

from orderlake.llm.bloom import possibly_repeated
from orderlake.llm.documents import (
    wrap_rows,
    first_per_key,
    text_or_empty,
    select_ids_and_texts,
)
from orderlake.operators.frames import explode_range
from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage

MAX_FILTER_BYTES = 64 * 1024 * 1024


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and `text_sha256`.

    Texts are compared in full without normalization, and a null text equals an empty one. Exactly one row is kept per
    distinct text, even if ids are duplicated: the one with the largest id, with nulls sorting lowest. Other columns
    are ignored, and an empty corpus returns no rows. `max_filter_bytes` caps the size of the broadcast Bloom filter
    and only affects how many rows are shuffled.
    """
    digests = stage(
        select_ids_and_texts(docs).select(
            "doc_id", unhex(sha2("text", 256)).alias("digest")
        )
    )
    is_candidate = possibly_repeated(digests, xxhash64("digest"), max_filter_bytes)
    candidates = stage(
        digests.filter(is_candidate)
        .groupBy("digest", "doc_id")
        .agg(count("*").alias("rows"))
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    members = explode_range(
        skew_join(candidates, groups, "digest", "inner"), col("rows"), "repeat"
    )
    candidate_results = members.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND repeat = 1 AS kept",
        "digest",
    )
    unique = digests.filter(~is_candidate).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    return (
        unique.unionByName(candidate_results)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as `kept`, with all input columns unchanged."""
    is_candidate = possibly_repeated(docs, xxhash64(text_or_empty()), max_filter_bytes)
    candidates = wrap_rows(docs.filter(is_candidate), key=sha2(text_or_empty(), 256))
    return docs.filter(~is_candidate).union(
        first_per_key(candidates, [desc("row.doc_id")]).select("row.*")
    )
