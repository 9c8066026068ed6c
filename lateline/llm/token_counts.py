"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of symbols, with every mergeable adjacent pair in a heap. The lowest-ranked pair is
popped and merged until none remain, and the token count is the number of symbols minus the number of merges. The
``tokenizers`` library only normalizes and pre-tokenizes the text, so that its Unicode tables apply; it does no merging.
"""

import json
import re
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lateline.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from lateline.llm.tasks import MIB, with_computed_columns
from lateline.llm.words import is_ascii_letter, is_between, is_space
from lateline.sources.files import StoragePath

_MAX_FILE_BYTES = 64 * MIB
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_LENGTH = 48
_PROBE_TEXT = "It's 42,  no?\n\n Ça va\t(né) b.\n"
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` for a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

    No tokens are added and no truncation or padding is applied. A special token in the text counts as one token.
    This is a single map over the rows, so duplicates are preserved and other columns may be null. Null or empty text
    has 0 tokens. A word of n bytes takes O(n log n) time, and pairs of equal rank merge from left to right. An existing
    ``n_tokens`` column is replaced. Raises ``ValueError`` if exact counts aren't possible for the tokenizer.
    """
    path = StoragePath(docs.sparkSession, tokenizer_file)
    if path.size() > _MAX_FILE_BYTES:
        raise ValueError(f"{tokenizer_file} is too large for a tokenizer")
    tokenizer_json = path.read_bytes().decode()
    TokenCounter(tokenizer_json).require_support()
    # Workers reuse broadcast values across tasks, which also preserves the counter's cache.
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_json))
    return with_computed_columns(
        docs, lambda texts: {"n_tokens": counter.value.count(texts)}, "n_tokens long"
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges that apply to ``symbols``. A heap entry is stale once either of its symbols has changed."""
    symbols = ["", *symbols, ""]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) == rank:
            symbols[left], symbols[right] = symbols[left] + symbols[right], ""
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            merge_count += 1
            for pair_start in (prev_index[left], left):
                if (
                    rank := ranks.get(
                        (symbols[pair_start], symbols[next_index[pair_start]])
                    )
                ) is not None:
                    heappush(heap, (rank, pair_start))
    return merge_count


class TokenCounter:
    """Counts tokens for one tokenizer. Texts are split into chunks at whitespace, and each distinct chunk is evaluated once."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model.get("merges", ())
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._settings = settings | {"model": model | {"vocab": {}, "merges": []}}
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def require_support(self) -> None:
        model = self._settings["model"]
        added_tokens = self._settings["added_tokens"]
        if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
            self._settings["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        if any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(
                f"a tokenizer may set none of {_UNSUPPORTED_MODEL_OPTIONS}"
            )
        if any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"an added token may set none of {_UNSUPPORTED_TOKEN_OPTIONS}"
            )
        if any(re.search(r"^[A-Za-z]|\s", token["content"]) for token in added_tokens):
            raise ValueError(
                "an added token may neither begin with a letter nor hold white space"
            )
        chunks, _ = _split_into_chunks(pa.array([_PROBE_TEXT]))
        if [
            word for chunk in chunks.to_pylist() for word in self._words(chunk)
        ] != self._words(_PROBE_TEXT):
            raise ValueError("the tokenizer's words must end where white space begins")

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        counts = np.fromiter(
            map(self._chunk_tokens, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return np.diff(lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets])

    @cached_property
    def _chunk_tokens(self) -> Callable[[str], int]:
        @_cache_short_texts
        def count_word_tokens(word: str) -> int:
            return len(word) - count_merges(
                [*word[:-1], word[-1] + self._word_end], self._ranks
            )

        @_cache_short_texts
        def count_chunk_tokens(chunk: str) -> int:
            segments = self._special.split(chunk)
            return (
                len(segments)
                - 1
                + sum(
                    count_word_tokens(word)
                    for text in segments
                    for word in self._words(text)
                )
            )

        return count_chunk_tokens

    @cached_property
    def _words(self) -> Callable[[str], list[str]]:
        tokenizer = Tokenizer.from_str(
            json.dumps(self._settings | {"added_tokens": []})
        )
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _cache_short_texts(count: Callable[[str], int]) -> Callable[[str], int]:
    cached_count = lru_cache(_MAX_CACHE_ENTRIES)(count)
    return lambda text: (
        cached_count(text) if len(text) <= _MAX_CACHED_LENGTH else count(text)
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at whitespace that follows visible ASCII or precedes a letter. Return the chunks and per-text chunk offsets."""
    content, offsets = unpack_binary(texts)
    is_visible = is_between(content, "!", "~")
    is_whitespace = is_space(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & is_visible[:-1]
    is_boundary[:-2] |= is_whitespace[:-1] & is_ascii_letter(content[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(content, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
