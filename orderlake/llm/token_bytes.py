"""A common interface over `tokenizers` and SentencePiece that splits space-prefixed text into byte spans."""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from orderlake.llm.arrays import to_ragged_bytes, pack_ragged
from orderlake.llm.encoding import ChunkedEncoder, Encoder

# SentencePiece's space marker.
_PIECE_SPACE = "▁"
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PROBE_TEXT = " A  probe:\t\ufb01 \uff21 e\u0301 \xa0\x07 "


@dataclass(frozen=True)
class ByteTokenizer:
    """An encoder, the bytes of each token ID (`spellings`), and an optional character that it `reads_as_space`."""

    encoder: ChunkedEncoder
    spellings: pa.Array
    reads_as_space: str | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode space-prefixed texts. Return token IDs, per-text offsets and whether each text round-trips exactly."""
        normalized = (
            pc.replace_substring(texts, self.reads_as_space, " ")
            if self.reads_as_space
            else texts
        )
        ids, offsets = self.encoder.encode(normalized)
        decoded, starts = to_ragged_bytes(self.spellings.take(ids))
        is_exact = pc.equal(
            pack_ragged(decoded, starts[offsets]), texts.cast(pa.binary())
        )
        return ids, offsets, is_exact.to_numpy(zero_copy_only=False)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(
            pc.binary_length(self.spellings).to_numpy()[ids], dtype=np.int64
        )


def _load_byte_level(content: bytes) -> ByteTokenizer:
    config = json.loads(content)
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))
    vocab = config["model"]["vocab"]
    bytes_by_id = {
        idx: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, idx in vocab.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = pa.array(
        [bytes_by_id.get(idx, b"") for idx in range(max(bytes_by_id) + 1)]
    )
    return ByteTokenizer(Encoder(json.dumps(config)), token_bytes)


def _load_sentencepiece(content: bytes) -> ByteTokenizer:
    model = SentencePieceProcessor(model_proto=content)
    adds_space = model.normalize("a").startswith(_PIECE_SPACE)

    def encode_text(prefixed_text: str) -> list[int]:
        """Encode text, dropping the leading space if the model adds its own. Fall back to the space token if empty."""
        return model.encode(prefixed_text[adds_space:]) or [
            model.piece_to_id(_PIECE_SPACE)
        ]

    pieces = [
        model.id_to_piece(idx).replace(_PIECE_SPACE, " ")
        for idx in range(model.vocab_size())
    ]
    byte_mask = list(map(model.is_byte, range(len(pieces))))
    token_bytes = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.encode()
        for piece, is_byte in zip(pieces, byte_mask)
    ]
    is_lossless = (
        sum(byte_mask) == 256
        and model.normalize(_PROBE_TEXT[adds_space:]).replace(_PIECE_SPACE, " ")
        == _PROBE_TEXT
    )
    can_split = is_lossless and not any(re.search("[^ ] ", piece) for piece in pieces)
    encoder = ChunkedEncoder(
        encode_text, np.array(list(map(len, token_bytes))), can_split
    )
    return ByteTokenizer(encoder, pa.array(token_bytes), _PIECE_SPACE)


def load_tokenizer(content: bytes) -> ByteTokenizer:
    """Load a byte-level `tokenizers` file or a SentencePiece model. Special tokens are treated as plain text."""
    return (
        _load_byte_level(content)
        if content.startswith(b"{")
        else _load_sentencepiece(content)
    )
