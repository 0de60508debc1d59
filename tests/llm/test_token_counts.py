import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderlake.llm import token_counts
from orderlake.llm.documents import read_table, tokenizer_path
from orderlake.llm.queries import document_token_counts
from orderlake.llm.token_counts import TokenCounter, count_tokens, build_merge_tables
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows, physical_plan

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_path(MODEL))


@pytest.mark.parametrize("longest_in_step", [0, 5, 256])
def test_token_counts_match_sentencepiece(model, longest_in_step, monkeypatch):
    monkeypatch.setattr(token_counts, "_LONGEST_IN_STEP", longest_in_step)
    rng = random.Random(longest_in_step)
    fragments = [
        *"   ▁\n\r\taaeeinst;){=-.1é́漢⿠\U0001f9ea\x00",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        " " * 15,
        "=" * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        character * length for character in " a=-" for length in (*range(40), 257, 5000)
    ]
    counts = TokenCounter(model, build_merge_tables(model)).count(pa.array(texts))
    assert counts.tolist() == [len(ids) for ids in model.encode(texts)]


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "no text", "empty"]
)
def test_counts_tokens_for_every_row(spark, model, rows):
    expected = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(make_corpus(spark, rows), tokenizer_path(MODEL)), expected)


def test_counts_sample_document_tokens_without_shuffle(spark, model, sample):
    docs = read_table(spark, sample, "documents").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(model.encode(row.text)))
        for row in docs
    ]
    result = document_token_counts(spark, sample)
    assert_rows(result, [(*row, row[2] > 4096) for row in counts])
    assert "Exchange" not in physical_plan(result)
