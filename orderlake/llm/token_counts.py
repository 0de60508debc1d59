"""Count tokens for a SentencePiece BPE model using vectorized merges over arrays of pre-tokens.

A batch's distinct pre-tokens are stored as one ragged array of symbols. Each iteration merges the lowest-ranked pair
in every pre-token, taking the leftmost on a tie. Pre-tokens with no mergeable pair left are excluded from later
iterations, and their remaining symbols are their tokens.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orderlake.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    pack_ragged,
    row_sums,
    slice_task_batches,
    unpack_ragged,
)
from orderlake.llm.documents import select_ids_and_texts

# Each iteration merges one pair per pre-token, so the cost is quadratic in its length. Longer pre-tokens use a heap.
_LONGEST_IN_STEP = 256
_NO_MERGE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000
_PROBE_TEXT = "A  probe:\n12 wörds, <s> <b> 漢字 \U0001f9ea\U0001f9ea "


def build_merge_tables(model: SentencePieceProcessor) -> dict[str, np.ndarray]:
    """Convert a model's vocabulary to lookup arrays. Symbols 0-3 are out-of-vocabulary characters of 1-4 bytes."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [
        idx
        for idx in range(model.vocab_size())
        if not any(check(idx) for check in special_checks)
    ]
    scores = {model.id_to_piece(idx): model.get_score(idx) for idx in regular_ids}
    characters = sorted(set("".join(scores)))
    vocab = [*characters, *(piece for piece in scores if len(piece) > 1)]
    symbol_ids = {piece: idx for idx, piece in enumerate(vocab, 4)}
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges = [
        (
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]],
            ranks[score],
            symbol_ids[piece],
        )
        for piece, score in scores.items()
        for split in range(1, len(piece))
        if piece[:split] in symbol_ids and piece[split:] in symbol_ids
    ]
    bigrams = {
        symbol_ids[left] << 32 | symbol_ids[right]
        for piece in scores
        for left, right in zip(piece, piece[1:])
    }
    return {
        "characters": np.array([ord(character) for character in characters], np.int64),
        "tokens": np.array(
            [
                1,
                2,
                3,
                4,
                *(1 if text in scores else len(text.encode()) for text in vocab),
            ],
            np.int8,
        ),
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "neighbours": np.array(sorted(bigrams), np.int64),
    }


class TokenCounter:
    """Counts tokens using the tables from `build_merge_tables`. The model is only used to normalize text."""

    def __init__(self, model: SentencePieceProcessor, tables: dict[str, np.ndarray]):
        self._model = model
        self._tokens = tables["tokens"]
        self._symbol_of = np.repeat(
            np.arange(4, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, _CODE_POINTS]),
        )
        self._symbol_of[tables["characters"]] = 4 + np.arange(len(tables["characters"]))
        pairs, ranks, merged = tables["merges"].T
        self._neighbours = pd.Index(tables["neighbours"])
        self._pairs = pd.Index(pairs)
        self._ranks = np.append(ranks, _NO_MERGE)
        self._merged = merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge index, or -1 (which has rank `_NO_MERGE`) if the pair cannot be merged."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lengths), np.int64)
        rows = np.arange(len(lengths))
        offsets = lengths_to_offsets(lengths)
        merges = self._find(symbols, np.roll(symbols, -1))
        merges[offsets[1:] - 1] = -1
        while len(rows):
            best = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            active = best >> 32 != _NO_MERGE
            keep_mask = np.repeat(active, lengths)
            counts[rows[~active]] = row_sums(
                self._tokens[symbols[~keep_mask]], lengths_to_offsets(lengths[~active])
            )

            pos = best[active] & 0xFFFFFFFF
            symbols[pos] = self._merged[merges[pos]]
            keep_mask[pos + 1] = False
            rel_pos = pos - offsets[:-1][active]
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            rows = rows[active]
            lengths = lengths[active] - 1

            offsets = lengths_to_offsets(lengths)
            pos = offsets[:-1] + rel_pos
            merges[pos] = -1
            changed = np.concatenate([pos[rel_pos > 0] - 1, pos[rel_pos < lengths - 1]])
            merges[changed] = self._find(symbols[changed], symbols[changed + 1])
        return counts

    def _merge_by_heap(
        self, symbols: list[int], merges: dict[int, tuple[int, int]]
    ) -> int:
        """Count one long pre-token's tokens using heap-based BPE. A -1 sentinel marks both ends and deleted symbols."""
        symbols = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in merges:
                heapq.heappush(heap, (merges[pair][0], pos, pair))

        for pos in range(1, len(symbols) - 2):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = merges[pair][1], -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return int(self._tokens[[symbol for symbol in symbols if symbol >= 0]].sum())

    def _count_pre_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        is_short = lengths <= _LONGEST_IN_STEP
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        if not is_short.all():
            merges = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._ranks.tolist(), self._merged.tolist()),
                )
            )
            for row in np.flatnonzero(~is_short):
                counts[row] = self._merge_by_heap(
                    symbols[offsets[row] : offsets[row + 1]].tolist(), merges
                )
        return counts

    def count(self, texts: ArrowColumn) -> np.ndarray:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        symbols = self._symbol_of[
            np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        ]
        text_offsets = lengths_to_offsets(np.fromiter(map(len, normalized), int))
        # Merges cannot span characters that are never adjacent in any piece, such as a word's last letter and a space.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            )
            < 0
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pc.dictionary_encode(pack_ragged(symbols, boundaries))
        counts = self._count_pre_tokens(*unpack_ragged(pre_tokens.dictionary, np.int32))
        return row_sums(
            counts[pre_tokens.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 text size (`n_bytes`) and token count (`n_tokens`).

    BOS and EOS tokens are not counted, and null or empty texts have zero tokens. Rows are counted independently,
    regardless of ID or text length, without a shuffle. Other columns are ignored. `model_file` must be a BPE model
    with byte fallback and no user-defined symbols. It is read on the driver and broadcast to the executors. An empty
    corpus returns no rows.
    """
    model = SentencePieceProcessor(model_file=model_file)
    tables = build_merge_tables(model)
    if TokenCounter(model, tables).count(pa.array([_PROBE_TEXT]))[0] != len(
        model.encode(_PROBE_TEXT)
    ):
        raise ValueError(f"{model_file} is not a plain BPE model with byte fallback")
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.serialized_model_proto(), tables)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in slice_task_batches(batches, "text"):
            counter = counter or TokenCounter(
                SentencePieceProcessor(model_proto=broadcast.value[0]),
                broadcast.value[1],
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": counter.count(batch["text"]),
                }
            )

    return select_ids_and_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
