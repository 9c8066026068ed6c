"""Exact phrase matching over tokenized text, including substring matches in scripts written without spaces."""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import find_row_indices, unpack_binary
from lateline.llm.words import Words

# Thai, Lao, Tibetan, Myanmar, Khmer, kana, Yi and the Han ideographs.
_UNSPACED_SCRIPTS = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3000-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]"
)
PREFIX_BYTES = 8


class PhraseIndex:
    """A prefix index of phrases, given as word lists by id. Each phrase must be at least ``PREFIX_BYTES`` long."""

    def __init__(self, phrases: Mapping[int, list[str]]):
        self._numbers: dict[bytes, list[int]] = {}
        self._lengths: dict[int, set[int]] = {}
        for phrase_id, words in phrases.items():
            left_pad, right_pad = (
                "" if _UNSPACED_SCRIPTS.match(char) else " "
                for char in (words[0][:1], words[-1][-1:])
            )
            phrase = f"{left_pad}{' '.join(words)}{right_pad}".encode()
            self._numbers.setdefault(phrase, []).append(phrase_id)
            self._lengths.setdefault(
                int.from_bytes(phrase[:PREFIX_BYTES], "little"), set()
            ).add(len(phrase))
        self._heads = pa.array(list(self._lengths), pa.uint64())

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, phrase_id, start_word, end_word)`` for each match in word order. The end is exclusive."""
        if not self._numbers or not len(words):
            return
        content, word_offsets = unpack_binary(
            pc.binary_join_element_wise("", words.vocabulary, " ").take(words.codes)
        )
        padded = content.tobytes() + b" " * PREFIX_BYTES
        prefixes = np.ndarray(len(content), "<u8", padded, strides=1)
        for offset in pc.indices_nonzero(
            pc.is_in(pa.array(prefixes.copy()), self._heads)
        ).to_pylist():
            for length in self._lengths[int(prefixes[offset])]:
                if phrase_ids := self._numbers.get(padded[offset : offset + length]):
                    first_word, last_word = find_row_indices(
                        word_offsets, [offset, offset + length - 2]
                    ).tolist()
                    row = int(find_row_indices(words.bounds, first_word))
                    if last_word < words.bounds[row + 1]:
                        yield from (
                            (row, phrase_id, first_word, last_word + 1)
                            for phrase_id in phrase_ids
                        )
