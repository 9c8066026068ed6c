"""Dense text features for the toxicity classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import (
    count_by_row,
    distinct,
    pack_binary,
    offsets_to_row_indices,
    find_row_indices,
    find_run_offsets,
    unpack_binary,
)
from lateline.llm.words import folded_words, is_ascii_letter, is_between

FEATURES = (
    "core_hits",
    "distinct_hits",
    "core_density",
    "wide_density",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)

# Common English insults and profanity. All other lexicon terms are learned from labels.
INSULTS = tuple("""
    asshole bastard bitch bullshit cretin crap dickhead disgusting douchebag dumb dumbass fuck fucker fucking idiot
    idiotic idiots imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid twat
    wanker whore worthless
    """.split())
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros
    """.split())
# Characters substituted for letters to evade filters. An asterisk masks the original letter, so it maps to itself.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}

_STEM_LENGTHS = range(3, 8)
# Cap each term's count per text, or a single text could push any term into the lexicon.
_MAX_TERM_OCCURRENCES = 4
_LEETSPEAK_BYTE_TABLE = np.array(
    [ord(LEETSPEAK_MAP.get(chr(byte), "\0")) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxic text: whole words, and stems such as ``idio*``.

    ``core`` is a short list that covers the toxic texts, and ``wide`` holds every term strongly associated with toxicity.
    """

    core: tuple[str, ...] = INSULTS
    wide: tuple[str, ...] = ()


class TextProfile:
    """A batch of texts, tokenized into words after normalizing leetspeak (``id1ot``) and elongation (``stuuupid``)."""

    def __init__(self, texts: pa.Array):
        # Append a newline to each text to separate its last letters from the start of the next text.
        content, offsets = unpack_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self._content, self._bounds = content, offsets
        self._letters = is_ascii_letter(content)
        self._disguised, self._stretched = _disguised(
            content, self._letters
        ), _stretched(content, self._letters)
        normalized = content.copy()
        normalized[self._disguised] = _LEETSPEAK_BYTE_TABLE[content[self._disguised]]
        normalized_offsets = offsets - np.searchsorted(self._stretched, offsets)
        self.words = folded_words(
            pack_binary(
                np.delete(normalized, self._stretched), normalized_offsets, pa.string()
            )
        )

    def term_uses(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct terms, plus the row index, term index and capped count of each (text, term) pair."""
        words = self.words.vocabulary
        lengths = pc.utf8_length(self.words.vocabulary)
        stems = [
            pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
            for n in _STEM_LENGTHS
        ]
        wildcard_stems = pc.binary_join_element_wise(pa.concat_arrays(stems), "*", "")
        encoded = pa.concat_arrays([words, wildcard_stems]).dictionary_encode()
        row_keys = offsets_to_row_indices(self.words.bounds) << 32
        pair_counts = []
        for term_indices in (
            encoded.indices.fill_null(-1).to_numpy().reshape(1 + len(stems), len(words))
        ):
            pairs = np.sort(row_keys | term_indices[self.words.codes])
            pairs = pairs[pairs >= 0]
            run_offsets = find_run_offsets(pairs)
            pair_counts.append(
                np.stack([pairs[run_offsets[:-1]], np.diff(run_offsets)])
            )
        pairs, counts = np.hstack(pair_counts)
        return (
            encoded.dictionary,
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.minimum(counts, _MAX_TERM_OCCURRENCES),
        )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return one row of ``FEATURES`` per text. All features are 0 for an empty text."""
        content = self._content
        word_counts = np.diff(self.words.bounds)
        is_core = self._hits(lexicon.core)
        is_wide = self._hits(lexicon.wide)
        is_second_person = self._hits(SECOND_PERSON)
        is_punctuation = (
            is_between(content, "!", "~")
            & ~self._letters
            & ~is_between(content, "0", "9")
        )
        obfuscation_counts = sum(
            np.diff(np.searchsorted(positions, self._bounds))
            for positions in (self._disguised, self._stretched)
        )

        def rate_per_word(mask: np.ndarray) -> np.ndarray:
            return count_by_row(self.words.bounds, mask) / np.maximum(word_counts, 1)

        def rate_per_byte(mask: np.ndarray) -> np.ndarray:
            return count_by_row(self._bounds, mask) / np.maximum(
                np.diff(self._bounds), 1
            )

        columns = {
            "core_hits": count_by_row(self.words.bounds, is_core),
            "distinct_hits": self._distinct(is_core | is_wide),
            "core_density": rate_per_word(is_core),
            "wide_density": rate_per_word(is_wide),
            "insult_density": rate_per_word(self._hits(INSULTS)),
            "second_person_density": rate_per_word(is_second_person),
            "second_person_proximity": self._proximity(is_core, is_second_person),
            "capital_rate": rate_per_byte(is_between(content, "A", "Z")),
            "punctuation_rate": rate_per_byte(is_punctuation),
            "exclamation_rate": rate_per_byte(content == ord("!")),
            "obfuscation_rate": obfuscation_counts / np.maximum(word_counts, 1),
            "words": word_counts,
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _hits(self, terms: tuple[str, ...]) -> np.ndarray:
        is_match = pc.is_in(self.words.vocabulary, pa.array(terms, pa.string()))
        if stem_pattern := "|".join(
            rf"\Q{term[:-1]}\E" for term in terms if term.endswith("*")
        ):
            is_match = pc.or_(
                is_match,
                pc.match_substring_regex(self.words.vocabulary, f"^(?:{stem_pattern})"),
            )
        return is_match.to_numpy(zero_copy_only=False)[self.words.codes]

    def _distinct(self, hits: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(hits)
        pairs = distinct(
            find_row_indices(self.words.bounds, positions) << 32
            | self.words.codes[positions]
        )
        return np.bincount(pairs >> 32, minlength=len(self._bounds) - 1)

    def _proximity(self, hits: np.ndarray, is_second_person: np.ndarray) -> np.ndarray:
        """Return each text's inverse minimum word distance from a pronoun to a lexicon hit, or 0 if either is missing."""
        positions = np.flatnonzero(hits | is_second_person)
        row_indices = find_row_indices(self.words.bounds, positions)
        is_pronoun_hit_pair = (row_indices[1:] == row_indices[:-1]) & (
            hits[positions[1:]] != hits[positions[:-1]]
        )
        proximity = np.zeros(len(self._bounds) - 1)
        np.maximum.at(
            proximity,
            row_indices[1:][is_pronoun_hit_pair],
            1 / np.diff(positions)[is_pronoun_hit_pair],
        )
        return proximity


def _disguised(content: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the positions of leetspeak characters that appear alone or in pairs between letters."""
    positions = np.flatnonzero(
        is_between(content, min(LEETSPEAK_MAP), max(LEETSPEAK_MAP))
    )
    positions = positions[_LEETSPEAK_BYTE_TABLE[content[positions]] > 0]
    is_letter = np.append(is_letter, [False, False])
    single_positions = positions[is_letter[positions - 1] & is_letter[positions + 1]]
    pair_starts = positions[
        is_letter[positions - 1]
        & np.isin(positions + 1, positions)
        & is_letter[positions + 2]
    ]
    return np.sort(np.concatenate([single_positions, pair_starts, pair_starts + 1]))


def _stretched(content: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the positions of all but the first letter in each run of three or more identical letters."""
    triple_starts = np.flatnonzero(
        is_letter[:-2] & (content[:-2] == content[1:-1]) & (content[:-2] == content[2:])
    )
    return np.union1d(triple_starts + 1, triple_starts + 2)
