"""Vectorized word splitting for a batch of texts, without allocating a Python object per word."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    find_row_indices,
    unpack_binary,
)

# The constants of the SplitMix64 generator: 2^64 divided by the golden ratio, and its two multipliers.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, as runs of bytes selected by ``word_mask``. ``bounds`` holds per-text offsets."""

    def __init__(
        self, content: np.ndarray, byte_offsets: np.ndarray, word_mask: np.ndarray
    ):
        self._content = content
        self._content_bounds = byte_offsets
        self._inside = word_mask
        is_boundary = np.ones(len(content) + 1, bool)
        np.not_equal(word_mask[1:], word_mask[:-1], out=is_boundary[1:-1])
        is_boundary[byte_offsets] = True
        self._starts = np.flatnonzero(word_mask & is_boundary[:-1])
        self._ends = np.flatnonzero(word_mask & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self._starts, byte_offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def vocabulary(self) -> pa.Array:
        """Word ``i`` is ``vocabulary[codes[i]]``."""
        return self._coded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        return self._coded.indices.to_numpy().astype(np.intp)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return _hashes(self._content, self._starts, self._ends - self._starts)

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        next_hashes = np.empty_like(self.hashes)
        last_word_indices = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        for _ in range(n - 1):
            np.multiply(ngram_hashes[1:], _GOLDEN.view(np.int64), out=next_hashes[:-1])
            next_hashes[last_word_indices] = 0
            next_hashes += self.hashes
            ngram_hashes, next_hashes = next_hashes, ngram_hashes
        return ngram_hashes

    def grams_at(self, positions: np.ndarray, n: int) -> np.ndarray:
        """Compute ``grams`` only at ``positions``, each of which must start a full n-gram."""
        ngram_hashes = np.zeros(len(positions), np.int64)
        for offset in reversed(range(n)):
            ngram_hashes = (
                ngram_hashes * _GOLDEN.view(np.int64) + self.hashes[positions + offset]
            )
        return ngram_hashes

    def has_room(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram within their text."""
        mask = np.ones(len(self), bool)
        tail_lengths = np.minimum(np.diff(self.bounds), n - 1)
        mask[expand_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def span(self, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the code point range of words ``[start_word, end_word)`` within their text."""
        byte_offsets = [
            self._content_bounds[find_row_indices(self.bounds, start_word)],
            self._starts[start_word],
            self._ends[end_word - 1],
        ]
        text_start, start, stop = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, stop - text_start

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return pack_binary(
            self._content[self._inside],
            lengths_to_offsets(self._ends - self._starts),
            pa.string(),
        ).dictionary_encode()

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._content & 0xC0 == 0x80)


class _FoldedWords(Words):
    @cached_property
    def vocabulary(self) -> pa.Array:
        raw_words = self._coded.dictionary
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(raw_words)], raw_words), "\n"
        )[0].as_py()
        normalized = unicodedata.normalize("NFKC", joined).casefold()
        return pc.split_pattern(pa.array([normalized]), "\n").values[: len(raw_words)]

    @cached_property
    def hashes(self) -> np.ndarray:
        content, offsets = unpack_binary(self.vocabulary)
        return _hashes(content, offsets[:-1], np.diff(offsets))[self.codes]


def spaced_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    content, offsets = unpack_binary(pc.ascii_lower(texts))
    return Words(content, offsets, ~is_space(content))


def folded_words(texts: pa.Array) -> Words:
    """Extract runs of Unicode letters, marks and digits, with NFKC normalization and case folding."""
    content, offsets = unpack_binary(texts)
    return _FoldedWords(content, offsets, _is_alphanumeric(content))


def is_between(content: np.ndarray, low: str, high: str) -> np.ndarray:
    return content - ord(low) <= ord(high) - ord(low)


def is_space(content: np.ndarray) -> np.ndarray:
    return (content == ord(" ")) | is_between(content, "\t", "\r")


def is_ascii_letter(content: np.ndarray) -> np.ndarray:
    return is_between(content | 0x20, "a", "z")


def _is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a letter, mark or digit."""
    mask = is_ascii_letter(content) | is_between(content, "0", "9")
    non_ascii_indices = np.flatnonzero(content >= 0x80)
    char_offsets = np.append(
        np.flatnonzero(content[non_ascii_indices] >= 0xC0), len(non_ascii_indices)
    )
    characters = pack_binary(
        content[non_ascii_indices], char_offsets, pa.string()
    ).dictionary_encode()
    is_word_char = pc.match_substring_regex(
        characters.dictionary, r"[\pL\pM\pN]"
    ).to_numpy(zero_copy_only=False)
    mask[non_ascii_indices] = np.repeat(
        is_word_char[characters.indices.to_numpy()], np.diff(char_offsets)
    )
    return mask


def _hashes(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by mixing every 8-byte block with the remaining byte count and summing the results."""
    blocks = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        values = blocks[positions] & _PREFIX_MASKS.take(remaining_bytes, mode="clip")
        values += remaining_bytes.view(np.uint64) * _GOLDEN
        for shift, factor in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
            values ^= values >> shift
            values *= factor
        return (values ^ values >> 31).view(np.int64)

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_word_indices] - 1) >> 3
    word_indices = np.repeat(long_word_indices, extra_blocks)
    offsets = 8 * expand_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes
