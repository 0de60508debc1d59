from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import spark_partition_id

import corpus_pipeline
from orderlake.llm.documents import read_table
from orderlake.llm.queries import packed_pieces
from orderlake.sources.scratch import stage
from tests.llm.corpora import make_corpus, edge_case_rows, random_text
from tests.llm.test_jaccard_join import brute_force as near_groups
from tests.llm.test_packing import expected_pieces

DOCS_SCHEMA = "doc_id long, text string, source string"


def results_by_stage(spark, docs, data_dir):
    results = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert not results or docs.dtypes == results[0].dtypes
        results.append(docs)
        docs = stage(stage_fn(spark, docs, data_dir))
    return [result.collect() for result in (*results, docs)]


def test_each_stage_consumes_previous_stage_output(spark, tiny):
    raw, filtered, exact_deduped, near_deduped, mixed, packed = results_by_stage(
        spark, read_table(spark, tiny, "documents"), tiny
    )
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, tiny, "labels").filter("quality = 0").collect()
    }
    assert (
        set(filtered) < set(raw)
        and len(filtered) > 0.75 * len(raw)
        and not low_quality_ids & {row.doc_id for row in filtered}
    )
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    canonical_ids = {
        group for _, _, group in near_groups([row[:2] for row in exact_deduped], 5, 80)
    }
    assert sorted(row.doc_id for row in near_deduped) == sorted(canonical_ids) and len(
        near_deduped
    ) < len(exact_deduped) < len(filtered)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_last_stage_stores_token_ids(spark, tiny):
    rows = [(1, random_text(1, 700)), (2, random_text(2, 30)), (2, random_text(2, 30))]
    _, pack = corpus_pipeline.STAGES[-1]
    packed = stage(pack(spark, make_corpus(spark, rows), tiny))
    assert packed.columns == [
        *packed_pieces(spark, tiny).columns,
        "ids",
        "shard",
        "shard_row",
    ]
    pieces = packed.collect()
    actual = Counter(
        (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
        for row in pieces
    )
    assert actual == Counter(expected_pieces(rows, 1024))
    assert all(row.ids_crc32 == crc32(row.ids) for row in pieces)


def test_packing_preserves_mix_shards_and_row_order(spark, tiny):
    mixed = corpus_pipeline.mix(spark, read_table(spark, tiny, "documents"), tiny)
    packed = stage(corpus_pipeline.pack(spark, stage(mixed), tiny).repartition(3))
    ordered_rows = (
        packed.filter("start = 0")
        .orderBy("shard", "shard_row")
        .select("doc_id", "shard")
        .collect()
    )
    assert ordered_rows == mixed.select("doc_id", spark_partition_id()).collect()
    assert len({row.shard for row in ordered_rows}) == 8


@pytest.mark.parametrize(
    "rows, survivors",
    [(edge_case_rows(), {7, 9, None}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_corpora_without_labels(
    spark, tmp_path, rows, survivors
):
    make_corpus(spark, rows, DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_corpus(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == survivors
