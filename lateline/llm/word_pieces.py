"""Lossless subword tokenization: a known word is one token, and an out-of-vocabulary word is split into pieces.

Such a word gets a trailing space and is split every three bytes. Unknown pieces fall back to byte tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import lengths_to_offsets, expand_ranges, unpack_binary
from lateline.llm.window_network import BOUNDARY_TOKEN
from lateline.llm.words import Words

BYTE_TOKEN_OFFSET = BOUNDARY_TOKEN + 1
PIECE_TOKEN_OFFSET = BYTE_TOKEN_OFFSET + 256

_PIECE_BYTES = 3
_SHIFTS = 8 * np.arange(_PIECE_BYTES)[::-1]


@dataclass(frozen=True)
class Vocabulary:
    """Assigns token IDs to all bytes, then to ``pieces`` (packed integers in ascending order), then to ``words``."""

    words: pa.Array
    pieces: np.ndarray

    def __len__(self) -> int:
        return PIECE_TOKEN_OFFSET + len(self.pieces) + len(self.words)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a batch of texts and return the flat token array and per-text offsets."""
        tokens, offsets = self.spell(words.vocabulary)
        lengths = np.diff(offsets)[words.codes]
        return (
            tokens[expand_ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize individual words and return the flat token array and per-word offsets."""
        word_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        is_unknown = word_indices < 0
        pieces, piece_offsets = split_into_pieces(words.filter(is_unknown))
        subword_tokens, subword_offsets = self._piece_tokens(pieces)
        lengths = np.ones(len(words), np.int64)
        lengths[is_unknown] = np.diff(subword_offsets[piece_offsets])
        tokens = np.repeat(
            word_indices + PIECE_TOKEN_OFFSET + len(self.pieces), lengths
        ).astype(np.uint16)
        tokens[np.repeat(is_unknown, lengths)] = subword_tokens
        return tokens, lengths_to_offsets(lengths)

    def _piece_tokens(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_indices = (
            pc.index_in(pa.array(pieces), pa.array(self.pieces))
            .fill_null(-1)
            .to_numpy()
        )
        piece_bytes = pieces[:, None] >> _SHIFTS & 255
        tokens = piece_bytes + BYTE_TOKEN_OFFSET
        keep_mask = np.ones(piece_bytes.shape, bool)
        keep_mask[:, 1:] = (piece_indices < 0)[:, None] & (
            piece_bytes[:, :-1] != ord(" ")
        )
        tokens[:, 0] = np.where(
            piece_indices < 0, tokens[:, 0], piece_indices + PIECE_TOKEN_OFFSET
        )
        return tokens[keep_mask], lengths_to_offsets(keep_mask.sum(axis=1))


def split_into_pieces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces as packed integers, with per-word offsets. Each word's last piece is padded with spaces."""
    content, byte_offsets = unpack_binary(words)
    piece_offsets = lengths_to_offsets(np.diff(byte_offsets) // _PIECE_BYTES + 1)
    padded = np.full(piece_offsets[-1] * _PIECE_BYTES, ord(" "), np.uint8)
    padded[expand_ranges(piece_offsets[:-1] * _PIECE_BYTES, np.diff(byte_offsets))] = (
        content
    )
    return padded.reshape(-1, _PIECE_BYTES) @ (1 << _SHIFTS), piece_offsets
