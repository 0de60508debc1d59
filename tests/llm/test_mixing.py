import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, sqrt

from orderlake.llm.documents import read_table
from orderlake.llm.mixing import cyclic_weights, fixed_weights, mix_sources
from orderlake.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, split_words
from tests.support import assert_rows, make_df, physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("long") for value in (20, 14, 9))
    counts = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(population, successes, draws, col("id")))
        .count()
        .collect()
    )
    expected_pmf = {
        n: math.comb(14, n) * math.comb(6, 9 - n) / math.comb(20, 9)
        for n in range(3, 10)
    }
    assert {n: count / 20_000 for n, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = {1: 9000, 2: 3000, 3: 1, 4: 0, 5: 77}
    assignments = assign_blocks_to_shards(
        make_df(spark, "stream int, quota long", quotas.items()), shards=300
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (stream, block) for stream in quotas for block in range(quotas[stream])
    ]
    assert Counter(Counter(row.shard for row in assignments).values()) == {
        40: 222,
        41: 78,
    }
    stream_blocks_per_shard = Counter(
        row.shard for row in assignments if row.stream == 2
    )
    assert statistics.variance(stream_blocks_per_shard.values()) == pytest.approx(
        40 * 0.25 * 0.75, rel=0.25
    )


def test_mix_redistributes_excess_from_capped_sources_and_is_deterministic(spark):
    sizes = {
        "B": [20] * 400 + [*range(1, 41)],
        "a": [10] * 5,
        "z": [0],
        "é": [13] * 10,
        None: [25] * 40,
    }
    rows = [
        (None, random_text(size, size), source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(doc_id, text, source) for doc_id, (_, text, source) in enumerate(rows)]
    # Of 10,000 words, "z" is capped at 0, "a" at 150 and "é" at 390. The excess fills null to its cap; "B" supplies the rest.
    targets = {"B": 6460.0, "a": 150.0, "z": 0.0, "é": 390.0, None: 3000.0}
    options = {"weight": cyclic_weights([1, 2, 3]), "block_words": 100, "min_shards": 5}
    mix = mix_sources(make_corpus(spark, rows, DOCS_SCHEMA), **options)
    usage = mix.usage().collect()
    assert {row.source: row.target for row in usage} == targets
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in sizes
    } == pytest.approx(targets, abs=4)
    assert {row.taken / row.size for row in usage if row.size} == {0, 1, 3}

    mixed = mix.rows().select("doc_id", spark_partition_id()).collect()
    assert Counter(doc_id for doc_id, _ in mixed) == {
        row.doc_id: row.taken // row.size for row in usage if row.taken
    }
    for shard in range(5):
        doc_ids = [doc_id for doc_id, partition_id in mixed if partition_id == shard]
        assert (
            doc_ids != sorted(doc_ids)
            and 1700
            < sum(len(split_words(rows[doc_id][1])) for doc_id in doc_ids)
            < 2300
        )
    rerun = mix_sources(
        make_corpus(spark, rows[::-1], DOCS_SCHEMA).repartition(2), **options
    )
    assert rerun.rows().select("doc_id", spark_partition_id()).collect() == mixed


def water_filling_targets(sizes, weights):
    """Compute per-source word targets by iteratively redistributing the remaining budget across uncapped sources."""
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped.keys()
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and rate * weights[name] > 3 * size
        }
        if not newly_capped:
            return {name: capped.get(name, rate * weights[name]) for name in sizes}
        capped |= newly_capped


def make_skewed_sources():
    rng = random.Random(3)
    return [
        [int(rng.lognormvariate(3, 1.8)) for _ in range(rng.choice([2, 9, 60]))]
        for _ in range(25)
    ]


@pytest.mark.parametrize(
    "sources, tolerance",
    [([[20_000] + [50] * 400] * 9, 0.01), (make_skewed_sources(), 1)],
    ids=["one long text", "uneven"],
)
def test_target_error_is_at_most_half_the_smallest_unsampled_document(
    spark, sources, tolerance
):
    doc_sizes = {f"s{i:02}": sizes for i, sizes in enumerate(sources)}
    rows = [("w " * size, name) for name, sizes in doc_sizes.items() for size in sizes]
    docs = make_corpus(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCS_SCHEMA
    )
    usage = (
        mix_sources(docs, cyclic_weights([1, 2, 3]), block_words=500).usage().collect()
    )
    weights = {name: 1 + i % 3 for i, name in enumerate(doc_sizes)}
    for name, target in water_filling_targets(
        {name: sum(sizes) for name, sizes in doc_sizes.items()}, weights
    ).items():
        source_usage = [row for row in usage if row.source == name and row.size]
        epochs, error = target // sum(doc_sizes[name]), abs(
            sum(row.taken for row in source_usage) - target
        )
        assert (
            source_usage[0].target == pytest.approx(target)
            and error <= tolerance * target
        )
        assert all(
            row.taken / row.size == len(row.shards)
            and len(row.shards) - epochs in (0, 1)
            for row in source_usage
        )
        unsampled_sizes = [
            row.size for row in source_usage if len(row.shards) == epochs
        ]
        assert error <= min(unsampled_sizes, default=max(doc_sizes[name])) / 2


@pytest.mark.parametrize("texts", [edge_case_rows(), []], ids=["odd", "empty"])
def test_mix_handles_edge_case_corpora(spark, texts):
    rows = [(*row, None) for row in texts] + [(*row, "unwanted") for row in texts]
    docs = make_corpus(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(docs, fixed_weights({None: 1}))
    sizes = [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows]
    expected = [
        (doc_id, size, 0 if source else 2 * size) for doc_id, size, source in sizes
    ]
    assert_rows(mix.usage().select("doc_id", "size", "taken"), expected)
    assert mix.rows().dtypes == docs.dtypes
    assert_rows(
        mix.rows().select("doc_id", "text"),
        2 * [row for row in texts if split_words(row[1])],
    )


def test_texts_are_shuffled_once_for_join_and_once_for_sharding(spark_at_scale, tiny):
    mixed = mix_sources(
        read_table(spark_at_scale, tiny, "documents"), sqrt("source_size")
    ).rows()
    plan = physical_plan(mixed, "formatted")
    assert (
        sum("row#" in columns for columns in re.findall(r"\) Exchange\nInput .*", plan))
        == 2
    )
    assert not re.search("Python|Arrow|Pandas", plan)
