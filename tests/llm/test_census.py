from collections import Counter

import pyarrow as pa
import pytest

from orderlake.llm import census
from orderlake.llm.arrays import row_sums
from orderlake.llm.census import (
    PARTIAL_COUNTS_SCHEMA,
    DocumentBlocks,
    merge_partial_counts,
    tally,
)
from orderlake.llm.documents import select_ids_and_texts
from orderlake.llm.words import Words
from tests.llm.corpora import make_corpus, random_text, split_words
from tests.support import assert_rows


@pytest.mark.parametrize(
    "direct_bits, relay_bits", [(13, 0), (2, 2)], ids=["direct", "through relays"]
)
def test_global_word_counts_are_joined_back_to_each_document(
    spark, monkeypatch, direct_bits, relay_bits
):
    monkeypatch.setattr(census, "_DIRECT_BITS", direct_bits)
    rows = [(i, "hot " * i + random_text(i, 50)) for i in range(80)]
    blocks = DocumentBlocks(
        select_ids_and_texts(make_corpus(spark, rows)), block_bytes=2000
    )
    word_counter = blocks.census()
    assert word_counter.relay_bits == relay_bits

    def sum_word_counts(_, block_docs, global_counts):
        words = Words(block_docs["text"])
        sums = row_sums(
            word_counter.totals(global_counts, words.fingerprints()), words.offsets
        )
        return pa.table({"doc_id": block_docs["doc_id"], "total": sums})

    partial_counts_df = blocks.apply(
        lambda block, block_docs: word_counter.ballots(
            block, Words(block_docs["text"]).fingerprints()
        ),
        PARTIAL_COUNTS_SCHEMA,
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    expected = [
        (doc_id, sum(counts[word] for word in split_words(text) if counts[word] > 1))
        for doc_id, text in rows
    ]
    assert_rows(
        blocks.apply_with(
            tally(word_counter, partial_counts_df, at_least=2),
            sum_word_counts,
            "doc_id long, total long",
        ),
        expected,
    )
    assert_rows(
        merge_partial_counts(word_counter, partial_counts_df).select("count"),
        [(count,) for count in counts.values()],
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [(None, random_text(0, 20))] * 1000 + [
        (None, random_text(seed, 20)) for seed in range(1, 2001)
    ]
    blocks = DocumentBlocks(
        select_ids_and_texts(make_corpus(spark, rows)), block_bytes=12_000
    )
    sizes = [
        row.size
        for row in blocks.apply(
            lambda _, block_docs: pa.table({"size": [len(block_docs)]}), "size long"
        ).collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 1.5 * len(rows) / blocks.count


def test_fingerprints_depend_on_every_byte_and_length():
    words = [
        base[:i] + char + base[i + 1 :]
        for base in ("a" * 8, "a" * 41)
        for i in range(42)
        for char in "b\0"
    ]
    assert len(set(Words(pa.array([" ".join(words)])).fingerprints())) == len(
        set(words)
    )
