"""Compression-based language identification.

Each language has a zstandard dictionary of plain text in that language. A text is compressed with every dictionary
and assigned the language that gives the smallest output. Repeated words would match the text itself and carry no
language signal, so words are deduplicated within fixed-size windows before compression.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.tasks import (
    Columns,
    is_sample_candidate,
    save_intermediate,
    sanitized_text,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_EXCERPT_CHARACTERS = 600
_DEDUP_WINDOW_WORDS = 400
# Compress long texts in segments, since self-matches would otherwise outnumber dictionary matches.
_SEGMENT_BYTES = 2048
# The fast strategy with a target length leaves literals uncompressed, so size differences come only from matches.
_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    window_log=20,
    hash_log=17,
)


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionaries, keyed by language."""

    dictionaries: Mapping[str, bytes]


def fit_languages(
    docs: DataFrame, sample_size: int = 500, dictionary_bytes: int = 128 * 1024
) -> LanguageModel:
    """Build the dictionaries from excerpts of at most ``sample_size`` rows per ``lang``.

    Rows are sampled by a hash of ``doc_id`` and ``text``. Each language is first downsampled to a few times the
    sample size, so a dominant language does not cause task skew. Rows with a null language or no letters are
    ignored, and identical excerpts are deduplicated. Empty input produces an empty model. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = save_intermediate(labelled.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    candidates = labelled.join(F.broadcast(lang_counts), "lang").withColumn(
        "lot", F.xxhash64("doc_id", "text")
    )
    candidates = candidates.filter(
        is_sample_candidate(F.col("lot"), sample_size, F.col("count"))
    ).withColumn("text", sanitized_text())

    start = 1 + F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(1))
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(_EXCERPT_CHARACTERS)).alias(
        "excerpt"
    )
    valid = candidates.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "lot", excerpt
    )
    sample_expr = F.slice(
        F.sort_array(F.collect_set(F.struct("lot", "excerpt"))), 1, sample_size
    )
    samples = valid.groupBy("lang").agg(sample_expr["excerpt"]).collect()
    return LanguageModel(
        {
            lang: _build_dictionary(excerpts, dictionary_bytes)
            for lang, excerpts in samples
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``margin``, ``score`` and ``lang_accepted``, computed only from the full ``text``.

    ``lang_pred`` is the language that compresses best, with ties broken by name. ``margin`` is the fraction of bytes
    saved relative to the runner-up, and ``score``, from 0 to 1, scales that saving by the noise expected at the
    text's length. ``lang_accepted`` is the prediction, or ``und`` if the margin is below ``min_margin``.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model is empty.
    A single-language model always gives a margin of 0. This is a single map over the rows, so duplicate rows are
    preserved and other columns may be null. Existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        dictionaries = dict(sorted(broadcast_model.value.dictionaries.items())) or {
            UNDETERMINED: b""
        }
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                _compressed_sizes(normalized, content)
                for content in dictionaries.values()
            ]
        )
        best, runner_up = np.sort(sizes, axis=0)[[0, min(1, len(sizes) - 1)]]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bytes_saved = (runner_up - best) * has_letter
        margin = bytes_saved / np.maximum(runner_up, 1)
        predicted = np.where(
            has_letter,
            np.array(list(dictionaries), object)[sizes.argmin(axis=0)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predicted,
            "score": 1 - np.exp(-bytes_saved / np.sqrt(np.maximum(best, 1))),
            "margin": margin,
            "lang_accepted": np.where(margin >= min_margin, predicted, UNDETERMINED),
        }

    return with_computed_columns(
        docs,
        predict,
        "lang_pred string, score double, margin double, lang_accepted string",
    )


def _build_dictionary(excerpts: Iterable[str], max_bytes: int) -> bytes:
    return b" ".join(dict.fromkeys(_normalize_texts(pa.array(excerpts, pa.string()))))[
        :max_bytes
    ]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and deduplicate words within each window of ``_DEDUP_WINDOW_WORDS`` words."""

    def deduplicate_words(words: list[bytes]) -> bytes:
        windows = (
            words[start : start + _DEDUP_WINDOW_WORDS]
            for start in range(0, len(words), _DEDUP_WINDOW_WORDS)
        )
        return b" ".join(b" ".join(dict.fromkeys(window)) for window in windows)

    return [
        deduplicate_words(text.split())
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        chain_log=12, search_log=1, write_content_size=0, **_COMPRESSION_PARAMS
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[start : start + _SEGMENT_BYTES]))
            for start in range(0, len(text), _SEGMENT_BYTES)
        )
        for text in texts
    ]
