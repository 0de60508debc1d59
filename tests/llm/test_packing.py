import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm import encoding
from orderlake.llm.documents import read_table, tokenizer_path
from orderlake.llm.packing import bucket_sizes, decompose, pack_documents, write_buckets
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows, physical_plan

BYTE_BPE_FILE = "byte_bpe_50k.json"


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def assert_packed(docs, rows, max_length=1024):
    pieces = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), max_length).collect()
    actual = Counter(
        (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
        for row in pieces
    )
    assert actual == Counter(expected_pieces(rows, max_length))
    assert len({row.sequence_id for row in pieces}) == len(pieces)
    lengths_in_id_order = [
        2**row.bucket for row in sorted(pieces, key=lambda row: row.sequence_id)
    ]
    assert lengths_in_id_order == sorted(row.length for row in pieces)


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, buckets = decompose(np.array([1, 8, 21]), max_length=8)
    assert list(zip(doc_indices, 2**buckets)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_each_token_exactly_once(spark, rows):
    assert_packed(make_corpus(spark, rows), rows, max_length=64)


def test_packs_sample_documents_without_shuffle(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    assert_packed(docs, docs.select("doc_id", "text").collect())
    assert "Exchange" not in physical_plan(
        pack_documents(docs, tokenizer_path(BYTE_BPE_FILE))
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_chunk_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_CHUNKS", 1500)
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r'sdé1.!\x1c\x85  　漢क\U0001f9ea",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = encoding.Encoder(tokenizer.to_str())
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_output_is_partitioned_by_bucket(spark, tmp_path):
    sequences = pack_documents(
        make_corpus(spark, [(1, "a b c d"), (2, "a b c"), (3, "")]),
        tokenizer_path(BYTE_BPE_FILE),
    )
    write_buckets(sequences, str(tmp_path / "packed"))
    assert sorted(path.name for path in tmp_path.glob("packed/bucket=*")) == [
        "bucket=0",
        "bucket=2",
    ]
    assert_rows(
        bucket_sizes(spark.read.parquet(str(tmp_path / "packed"))),
        [(0, 1, 2, 2), (2, 4, 2, 8)],
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            make_corpus(spark, []), tokenizer_path(BYTE_BPE_FILE), max_length=1000
        )
