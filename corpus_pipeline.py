"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, mixing, packing.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages process texts of any
length without truncation and return empty output for empty input. All but the last preserve every input column,
regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.documents import read_table
from orderlake.llm.exact_dedup import drop_exact_duplicates
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.mixing import cyclic_weights, mix_sources, with_shard_positions
from orderlake.llm.quality_model import train_quality_model
from orderlake.llm.quality_rules import drop_low_quality
from orderlake.llm.queries import SOURCE_WEIGHTS, piece_manifest
from orderlake.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a quality model trained on the corpus labels.

    Null and empty texts count as too short. Each row is evaluated independently, including duplicates. If there are no
    labels, only the rule-based filters apply.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID.

    Null and empty texts are treated as equal, a null ID sorts lowest, and only one row is kept when IDs tie.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles and keep the smallest ID per cluster.

    Null and empty texts never match, null IDs sort last, and rows with the same ID and text count as one document.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, producing one shuffled shard per partition and output file.

    A document sampled twice yields two rows. A null source is a separate source. Null and empty texts are not sampled.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).rows()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row of the mixed corpus into sequences of at most 1024 tokens and return them with their token IDs.

    Sorting by `shard`, `shard_row` and `start` restores the mix order. A null or empty text yields only the end token.
    Duplicate rows are packed separately, and all other document columns are dropped.
    """
    return piece_manifest(with_shard_positions(docs), "shard", "shard_row")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_join", deduplicate_nearly),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
