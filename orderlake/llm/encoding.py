"""Batch text tokenization with a word-level cache that avoids re-encoding repeated words."""

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    ArrowColumn,
    to_ragged_bytes,
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
)

_REMEMBERED_CHUNKS = 500_000
_CHUNKS_PER_CALL = 64


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether the tokenizer preserves every byte and always splits before a space after a visible character."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space follows a character known not to be whitespace."""
    padded = np.pad(data, (3, 1))
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    # Non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    is_visible = (
        ((last > 0x20) & (last < 0x80))
        | ((second_last > 0xC2) & (second_last < 0xE0))
        | ((third_last == 0xE0) | ((third_last > 0xE3) & (third_last < 0xF0)))
    )
    return is_visible & (padded[3:] == 0x20)


class ChunkedEncoder:
    """Caching encoder that returns the same token ids as calling `encode_text` on each text.

    Set `can_split` if the tokenizer preserves every byte and always splits before a space after a visible character.
    Texts are then split into chunks of about one word, and only uncached chunks are encoded. Otherwise, texts are
    encoded whole. `token_bytes` maps each token id to its length in bytes.
    """

    def __init__(
        self,
        encode_text: Callable[[str], list[int]],
        token_bytes: np.ndarray,
        can_split: bool,
    ):
        self._ids_of = encode_text
        self._token_bytes = token_bytes
        self._can_cut = can_split
        self._forget()

    def _forget(self) -> None:
        self._chunks = self._chunk_ids = pa.array([], pa.binary())

    def _ask_library(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(
            map(self._ids_of, pack_ragged(data, offsets).cast(pa.string()).to_pylist())
        )
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )

    def _learn(self, chunks: pa.Array) -> None:
        """Encode and cache new chunks. Chunks share a tokenizer call where the output can be split again."""
        data, offsets = to_ragged_bytes(chunks)
        is_batch_start = ~_split_point_mask(data)[offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        ids, _ = self._ask_library(data, offsets[is_batch_start])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, pack_ragged(ids, id_offsets)]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, text_offsets = to_ragged_bytes(texts)
        if not self._can_cut:
            return self._ask_library(data, text_offsets)
        if (
            len(self._chunks) > _REMEMBERED_CHUNKS
            or self._chunks.nbytes > 24 * _REMEMBERED_CHUNKS
        ):
            self._forget()
        is_split_point = _split_point_mask(data)
        is_split_point[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split_point)
        # Put cached chunks first so that they keep their dictionary indices and new chunks are appended.
        num_cached = len(self._chunks)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._chunks, pack_ragged(data, chunk_offsets)])
        )
        self._learn(dict_encoded.dictionary[num_cached:])
        ids, id_offsets = unpack_ragged(
            self._chunk_ids.take(dict_encoded.indices[num_cached:]), np.uint32
        )
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]


class Encoder(ChunkedEncoder):
    """Encoder that matches the output of `tokenizers`, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        token_bytes[list(byte_lengths)] = list(byte_lengths.values())

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        super().__init__(
            encode_text, token_bytes, _splits_before_spaces(json.loads(definition))
        )
