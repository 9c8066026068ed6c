"""Toxicity scoring with boosted trees over dense features, calibrated to a probability.

The lexicon behind the features is also learned from the labels. To avoid target leakage, each training text's
features are computed with a lexicon fitted on the other folds. For the same reason, the calibration is fitted on
out-of-fold scores from the trees.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import pack_binary, offsets_to_row_indices, unpack_binary
from lateline.llm.boosting import BoostedTrees, Calibration, fit_calibration, fit_trees
from lateline.llm.tasks import (
    MIB,
    Columns,
    is_sample_candidate,
    map_texts,
    save_intermediate,
    sanitized_text,
    with_computed_columns,
)
from lateline.llm.toxicity_features import FEATURES, INSULTS, Lexicon, TextProfile
from lateline.llm.words import spaced_words

_NUM_FOLDS = 5
_SHINGLE_WORDS = 5
_MAX_CANDIDATE_TERMS = 2000
_MIN_PRECISION = 0.6
_MIN_TEXTS = 2
# Minimum log-likelihood ratios for core and wide lexicon terms. The latter is significant even among a million terms.
_WEAK_EVIDENCE_THRESHOLD = 8.0
_STRONG_EVIDENCE_THRESHOLD = 30.0
# A TextProfile with all its stems uses about 40 times the memory of its input texts.
_SLICE_BYTES = MIB


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.log_odds(TextProfile(texts).features(self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> ToxicityModel:
    """Train on the ``text`` of at most ``sample_size`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Documents are sampled by a hash of the ID, and their texts stay on the executors. Null IDs and labels are ignored,
    an ID with both labels is treated as toxic, and exact duplicates and most near-duplicates count once. Training
    requires both classes; otherwise every text scores 0.
    """
    sample_df = _sample_training_data(docs, labels, sample_size)
    *fold_lexicons, lexicon = _fit_fold_lexicons(sample_df)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        profile = TextProfile(batch["text"])
        row_count = len(batch)
        features = np.stack(
            [profile.features(fold_lexicon) for fold_lexicon in fold_lexicons]
        )[batch["fold"].to_numpy(), np.arange(row_count)]
        packed = pack_binary(features, np.arange(row_count + 1) * len(FEATURES))
        return {name: batch[name] for name in ("family", "fold", "toxic")} | {
            "features": packed
        }

    feature_table = map_texts(
        sample_df,
        extract_features,
        "family long, fold int, toxic int, features binary",
        _SLICE_BYTES,
    ).toArrow()
    feature_table = feature_table.sort_by("family")
    feature_matrix = unpack_binary(feature_table["features"], np.float64)[0].reshape(
        -1, len(FEATURES)
    )
    folds = feature_table["fold"].to_numpy()
    is_toxic = feature_table["toxic"].to_numpy()
    is_toxic = is_toxic * (not is_toxic.all())
    out_of_fold_scores = np.zeros(len(feature_matrix))
    for fold in range(_NUM_FOLDS):
        is_held_out = folds == fold
        out_of_fold_scores[is_held_out] = fit_trees(
            feature_matrix[~is_held_out], is_toxic[~is_held_out]
        ).log_odds(feature_matrix[is_held_out])
    return ToxicityModel(
        lexicon,
        fit_trees(feature_matrix, is_toxic),
        fit_calibration(out_of_fold_scores, is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the row would be labeled toxic, based only on its full ``text``.

    This is a single map over the rows, so duplicates are preserved with equal scores and other columns may be null.
    Null text is scored as an empty string, whose features are all 0. An existing ``toxicity`` column is replaced.
    """

    def score(texts: pa.Array) -> Columns:
        return {"toxicity": model.probabilities(texts)}

    return with_computed_columns(
        docs, score, "toxicity double", slice_bytes=_SLICE_BYTES
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("toxicity") < threshold).select("row.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return a sample of ``family, fold, toxic, text``, deduplicated on ``family`` (the text's minimum shingle hash)."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    ).join(docs.select("doc_id"), "doc_id", "semi")
    valid_labels = save_intermediate(valid_labels)
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.filter(
            is_sample_candidate(id_hash, sample_size, F.lit(valid_labels.count()))
        )
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )
    labeled_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    grouped_by_family = with_computed_columns(
        labeled_df, _compute_family_hashes, "family long"
    ).groupBy("family")
    deduplicated_df = grouped_by_family.agg(
        F.min(F.struct("doc_id", "toxic", "text")).alias("first")
    )
    fold = F.pmod(F.xxhash64("family"), F.lit(_NUM_FOLDS)).cast("int")
    return save_intermediate(
        deduplicated_df.select(
            "family", fold.alias("fold"), "first.toxic", "first.text"
        )
    )


def _compute_family_hashes(texts: pa.Array) -> Columns:
    words = spaced_words(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    row_indices = offsets_to_row_indices(words.bounds)
    is_shingle_start = words.has_room(_SHINGLE_WORDS)
    is_shingle_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    np.minimum.at(
        min_hashes,
        row_indices[is_shingle_start],
        words.grams(_SHINGLE_WORDS)[is_shingle_start],
    )
    return {"family": min_hashes}


def _fit_fold_lexicons(sample_df: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by a lexicon fitted on all folds."""
    row_count, toxic_count = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_count + 1) / (row_count + 2)
    terms = sorted({*INSULTS, *_select_candidate_terms(sample_df)})

    def count_candidate_terms(batch: pa.RecordBatch) -> Columns:
        batch_terms, row_indices, term_indices, counts = TextProfile(
            batch["text"]
        ).term_uses()
        term_indices = (
            pc.index_in(batch_terms, pa.array(terms))
            .fill_null(-1)
            .to_numpy()[term_indices]
        )
        is_candidate = term_indices >= 0
        doc_columns = {
            name: batch[name].take(row_indices[is_candidate])
            for name in ("family", "fold", "toxic")
        }
        return doc_columns | {
            "term": term_indices[is_candidate],
            "count": counts[is_candidate],
        }

    term_counts = map_texts(
        sample_df,
        count_candidate_terms,
        "family long, fold int, toxic int, term int, count long",
        _SLICE_BYTES,
    ).toArrow()
    return [
        _fit_lexicon(term_counts.filter(pc.field("fold") != fold), terms, base_rate)
        for fold in range(_NUM_FOLDS + 1)
    ]


def _select_candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return the most frequent terms in toxic texts, among those that occur less often in clean texts."""

    def count_terms_by_label(batch: pa.RecordBatch) -> Columns:
        terms, row_indices, term_indices, counts = TextProfile(
            batch["text"]
        ).term_uses()
        is_toxic = batch["toxic"].to_numpy()[row_indices]
        weights_by_column = {
            "texts": is_toxic,
            "toxic": counts * is_toxic,
            "clean": counts * (1 - is_toxic),
        }
        return {"term": terms} | {
            name: np.bincount(term_indices, weights, len(terms))
            for name, weights in weights_by_column.items()
        }

    grouped_by_term = map_texts(
        sample_df,
        count_terms_by_label,
        "term string, texts long, toxic long, clean long",
        _SLICE_BYTES,
    ).groupBy("term")
    totals_df = grouped_by_term.agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic", "clean"))
    )
    candidates_df = totals_df.filter(
        (F.col("texts") >= _MIN_TEXTS) & (F.col("toxic") > F.col("clean"))
    )
    top_terms_df = candidates_df.orderBy(F.desc("toxic"), "clean", "term").limit(
        _MAX_CANDIDATE_TERMS
    )
    return [row.term for row in top_terms_df.collect()]


def _fit_lexicon(term_counts: pa.Table, terms: list[str], base_rate: float) -> Lexicon:
    """Fit a lexicon. Core terms are chosen by greedy set cover, repeatedly adding the top-scoring term on uncovered texts."""
    families, is_toxic, term_indices, counts = (
        term_counts[name].to_numpy() for name in ("family", "toxic", "term", "count")
    )
    clean_counts = np.bincount(term_indices, counts * (1 - is_toxic), len(terms))

    def score_terms(toxic_mask: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood ratio of each term's toxic occurrence rate against the base rate of toxic texts."""
        toxic_counts = np.bincount(term_indices, counts * toxic_mask, len(terms))
        precision = np.maximum(
            toxic_counts / (toxic_counts + clean_counts + 1), base_rate
        )
        log_ratio = toxic_counts * np.log(
            precision / base_rate
        ) + clean_counts * np.log((1 - precision) / (1 - base_rate))
        return (
            log_ratio
            * (precision >= _MIN_PRECISION)
            * (np.bincount(term_indices, toxic_mask, len(terms)) >= _MIN_TEXTS)
        )

    core_indices = [terms.index(insult) for insult in INSULTS]
    while (
        gains := score_terms(
            is_toxic * ~np.isin(families, families[np.isin(term_indices, core_indices)])
        )
    ).max() >= _WEAK_EVIDENCE_THRESHOLD:
        core_indices.append(gains.argmax())
    wide_indices = np.flatnonzero(score_terms(is_toxic) >= _STRONG_EVIDENCE_THRESHOLD)
    return Lexicon(
        *(
            tuple(terms[index] for index in indices)
            for indices in (core_indices, wide_indices)
        )
    )
