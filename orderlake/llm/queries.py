"""Queries that run each operator with production settings on the tables in a corpus folder.

They return digests instead of texts and ids, so that two runs or two versions of a corpus are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from orderlake.llm.character_models import train_randomness_model
from orderlake.llm.chat_format import conversation_digests, format_turns
from orderlake.llm.collocations import find_frequent_phrases, rank_collocations
from orderlake.llm.documents import read_table, tokenizer_path
from orderlake.llm.exact_dedup import find_exact_duplicates
from orderlake.llm.jaccard_join import near_duplicate_groups
from orderlake.llm.line_dedup import remove_repeated_lines
from orderlake.llm.lm_scoring import score_documents
from orderlake.llm.mixing import cyclic_weights, mix_sources
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality_model import train_quality_model
from orderlake.llm.quality_rules import assess_quality
from orderlake.llm.secret_samples import labelled_samples
from orderlake.llm.secret_scan import KINDS, RULES, scan_secrets
from orderlake.llm.substring_dedup import remove_repeated_passages
from orderlake.llm.token_alignment import align_tokenizers
from orderlake.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (1, 2, 3)
_CONTEXT_TOKENS = 4096


def piece_manifest(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Pack documents and return each piece's position, token `ids` and checksum. Each piece fills its own sequence."""
    pieces = pack_documents(
        docs,
        tokenizer_path("byte_bpe_50k.json"),
        max_length=1024,
        end_id=0,
        carry=passthrough_columns,
    )
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    manifest_columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
    ]
    return pieces.select(*manifest_columns, "ids", *passthrough_columns)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens and return the manifest without token ids."""
    return piece_manifest(read_table(spark, folder, "documents")).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, percent=85
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    usage = mix_sources(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and return counts and a text digest per document."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    digests = {
        "n_removed": size("removed_lines").cast("long"),
        "kept_sha256": sha2("text", 256),
    }
    return deduplicated.withColumns(digests).drop("text", "removed_lines")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format logged turns and compute each conversation's sizes and digests from the formatted text."""
    return conversation_digests(format_turns(turns))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return `chat_digests` for all conversations."""
    return chat_digests(read_table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, folder, "documents"), is_held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word passages that occur more than once, and return counts and a text digest per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4096-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > _CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among those with identical text."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and pass/fail flags, using a model trained on the folder's labels."""
    docs = read_table(spark, folder, "documents")
    return assess_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations per language among two- to four-word phrases that occur at least 30 times."""
    return rank_collocations(
        find_frequent_phrases(
            read_table(spark, folder, "documents"), max_words=4, min_count=30
        ),
        2000,
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document token alignment between a byte-level and a SentencePiece tokenizer."""
    tokenizer_paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path(
        "piece_bpe_32k.model"
    )
    return align_tokenizers(
        read_table(spark, folder, "documents"), *tokenizer_paths
    ).documents


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the secrets in each document: counts and a digest of rule matches, and the spans of all findings.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, folder, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_label(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(
            span.match_start,
            array_position(lit(KINDS), span.kind),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return concat_ws(",", sort_array(transform(spans, to_sortable_label))["label"])

    return scan_secrets(docs, train_randomness_model(labelled_samples(docs))).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES],
        sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
