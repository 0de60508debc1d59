import hashlib
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm.documents import tokenizer_path
from orderlake.llm.queries import tokenizer_agreement
from orderlake.llm.token_alignment import align_tokenizers
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows, query


@pytest.fixture(scope="module")
def files():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def brute_force(rows, files):
    """Align whole texts byte by byte and return the expected document rows (groups last) and token pair rows."""
    a_tokenizer = Tokenizer.from_file(files[0])
    b_tokenizer = SentencePieceProcessor(model_file=files[1])
    a_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], []
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        a_ends = list(
            accumulate(len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids)
        )
        b_ends = list(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids))
        token_indices = [
            (bisect_right(a_ends, offset), bisect_right(b_ends, offset))
            for offset in range(a_ends[-1] + 1)
        ]
        boundaries = [
            token_indices[offset] for offset in [0, *sorted(set(a_ends) & set(b_ends))]
        ]
        groups = [
            (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
            for start, end in pairwise(boundaries)
        ]
        return groups, [
            (a_ids[a_index], b_ids[b_index])
            for a_index, b_index in set(token_indices[:-1])
        ]

    aligned = [align(text) for _, text in rows]
    counts = Counter(link for _, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    documents = []
    for (doc_id, _), (groups, links) in zip(rows, aligned):
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_stats = (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        digest = (
            serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()
        )
        documents.append(
            (doc_id, *token_counts, len(groups), *link_stats, digest, serialized_groups)
        )
    return documents, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def test_edge_case_texts_match_brute_force(spark_at_scale, files):
    edge_case_texts = [
        "a ▁b c",
        "▁",
        " ",
        "   x  y \n\n z ",
        "<|endoftext|> <s> </s><unk><0x41>",
        "it's 12345 \t",
    ]
    edge_case_texts += [
        "漢字 \U0001f9ea\U0001f9ea e\u0301 \x00\x7f\ufeff\ufffd \xa0 \u3000x"
    ] + ["one hot text"] * 40
    rows = edge_case_rows() + list(enumerate(edge_case_texts, 100))
    alignment = align_tokenizers(
        make_corpus(spark_at_scale, rows), *files, with_groups=True, block_bytes=500
    )
    documents, pairs = brute_force(rows, files)
    assert [row[1] for row in documents if row[0] in (1, 2, 100, 101)] == [0] * 4
    assert_rows(alignment.documents, documents)
    assert_rows(alignment.pairs, pairs)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_tokens_has_no_pairs(spark, files, rows):
    alignment = align_tokenizers(make_corpus(spark, rows), *files)
    assert_rows(
        alignment.documents, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    )
    assert alignment.pairs.isEmpty()


def test_sample_corpus_matches_brute_force(spark, tiny, files):
    documents, _ = brute_force(query(tiny, "SELECT doc_id, text FROM documents"), files)
    assert_rows(tokenizer_agreement(spark, tiny), [row[:-1] for row in documents])
