"""Tests for encoding words as whole-word, subword and byte tokens."""

import pyarrow as pa

from lateline.llm.word_pieces import Vocabulary, split_into_pieces
from lateline.llm.words import spaced_words


def test_tokenization_round_trips():
    vocabulary = Vocabulary(pa.array(["the"]), split_into_pieces(pa.array(["abcd"]))[0])
    token_bytes = [b"", *(bytes([byte]) for byte in range(256)), b"abc", b"d ", b"the "]
    tokens, offsets = vocabulary.encode(
        spaced_words(pa.array(["the abcd", "", "abc née \0 電車 the"]))
    )
    assert (
        b"".join(token_bytes[token] for token in tokens).decode()
        == "the abcd abc née \0 電車 the "
    )
    assert offsets.tolist() == [0, 3, 3, len(tokens)]
