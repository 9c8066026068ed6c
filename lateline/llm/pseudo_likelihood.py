"""Score text naturalness with masked language model pseudo-likelihood.

A network is trained on the corpus itself to predict a masked token from its left and right context. A text's score
is the sum of its tokens' log-probabilities. Words are delimited by whitespace. The most frequent words map to a
single token and the rest are split into subwords, so every word is both predicted and available as context.

Training is data-parallel: in each round, every shard trains its own replica of the weights, and the replicas are
averaged by tree aggregation on the executors. Only the vocabulary and one set of weights reach the driver.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import pack_binary, offsets_to_row_indices, unpack_binary
from lateline.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    save_intermediate,
    with_computed_columns,
)
from lateline.llm.window_network import WindowNetwork
from lateline.llm.word_pieces import (
    BYTE_TOKEN_OFFSET,
    PIECE_TOKEN_OFFSET,
    Vocabulary,
    split_into_pieces,
)
from lateline.llm.words import Words, spaced_words

_AVERAGING_FAN_IN = 32
_REPLICA_SCHEMA = "shard long, examples long, weights binary"
_TOKEN_COUNT_SCHEMA = "token long, uses long"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: the network, its weights, and a vocabulary that can tokenize any word."""

    network: WindowNetwork
    vocabulary: Vocabulary
    weights: np.ndarray

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the sum of token log-probabilities for each text."""
        tokens, offsets = self.vocabulary.encode(words)
        log_probs = self.network.log_probabilities(
            self.weights, *self.network.lay_out(tokens, offsets)
        )
        return np.bincount(offsets_to_row_indices(offsets), log_probs, len(offsets) - 1)


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    rounds: int = 3,
    epochs: int = 1,
    mask_rate: float = 0.15,
    shard_tokens: int = 3_000_000,
    seed: int = 0,
    max_subwords: int = 4096,
) -> MaskedModel:
    """Train a masked language model on every distinct ``text``, without truncation.

    The vocabulary holds up to ``network.classes`` squared whole words, up to ``max_subwords`` subwords of the
    remaining words, and all bytes. Tokens are chosen by frequency across all rows, with ties broken by token. The
    returned network's class count is resized to fit the vocabulary.

    Each epoch makes one pass over the corpus in ``rounds`` rounds and masks a new ``mask_rate`` fraction of tokens.
    Texts are deduplicated and sharded by content hash, so the model is independent of row order and partitioning,
    and duplicates cannot skew a shard. Null and empty texts are ignored; with no others, the vocabulary is byte-only.
    """
    if network.classes**2 + max_subwords + PIECE_TOKEN_OFFSET > 1 << 16:
        raise ValueError("words, pieces and bytes can be at most 65,536 tokens")
    model = _initialize_model(docs.select("text"), network, max_subwords, seed)
    vocabulary = model.vocabulary

    def encode(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = vocabulary.encode(spaced_words(batch["text"]))
        return {"tokens": pack_binary(tokens, offsets), "length": np.diff(offsets)}

    encoded_df = map_texts(
        docs.select("text"), encode, "tokens binary, length long"
    ).distinct()
    encoded_df = save_intermediate(
        encoded_df.withColumn(
            "key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "tokens"), 1)
        )
    )
    n_shards = math.ceil(
        (encoded_df.agg(F.sum("length")).first()[0] or 0) / rounds / shard_tokens
    )
    for step in range(rounds * epochs if n_shards else 0):
        round_df = encoded_df.filter(F.col("key") % rounds == step % rounds)
        round_df = round_df.withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(n_shards))
        )
        model = replace(
            model,
            weights=_train_round(round_df, n_shards, model, mask_rate, (seed, step)),
        )
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood``, and ``pseudo_perplexity``, which is low for typical text.

    ``n_tokens`` counts words rather than subwords, and perplexity is per word.

    Every token of every text is scored, in blocks of bounded size. This is a map-only operation, so duplicate rows
    are preserved and other columns may be null. A text that is null or has no tokens gets a log-likelihood of 0 and
    a null perplexity. Existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = spaced_words(texts)
        return {
            "n_tokens": np.diff(words.bounds),
            "log_likelihood": broadcast_model.value.log_likelihoods(words),
        }

    scored_df = with_computed_columns(
        docs, score_batch, "n_tokens long, log_likelihood double"
    )
    return scored_df.withColumn(
        "pseudo_perplexity", F.exp(F.try_divide(-F.col("log_likelihood"), "n_tokens"))
    )


def _initialize_model(
    texts_df: DataFrame, network: WindowNetwork, max_subwords: int, seed: int
) -> MaskedModel:
    def count_words(batch: pa.RecordBatch) -> Columns:
        words = spaced_words(batch["text"])
        return {"token": words.vocabulary, "uses": np.bincount(words.codes)}

    word_counts_df = _sum_token_counts(
        map_texts(texts_df, count_words, "token string, uses long")
    )
    # Sort alphabetically so that tokens in the same class share a prefix, and usually a language.
    whole_words = pa.array(
        sorted(_get_top_tokens(word_counts_df, network.classes**2)), pa.string()
    )
    words_df = word_counts_df.withColumnRenamed("token", "text")

    def count_oov_subwords(batch: pa.RecordBatch) -> Columns:
        oov_words = batch.filter(pc.invert(pc.is_in(batch["text"], whole_words)))
        return _count_subwords(*split_into_pieces(oov_words["text"]), oov_words["uses"])

    top_subwords = _get_top_tokens(
        _sum_token_counts(map_texts(words_df, count_oov_subwords, _TOKEN_COUNT_SCHEMA)),
        max_subwords,
    )
    vocabulary = Vocabulary(whole_words, np.array(sorted(top_subwords), np.int64))

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        return _count_subwords(*vocabulary.spell(batch["text"]), batch["uses"])

    token_counts = dict(
        _sum_token_counts(
            map_texts(words_df, count_tokens, _TOKEN_COUNT_SCHEMA)
        ).collect()
    )
    counts = np.array(
        [
            token_counts.get(token, token >= BYTE_TOKEN_OFFSET)
            for token in range(len(vocabulary))
        ],
        np.int64,
    )
    network = replace(network, classes=math.ceil(math.sqrt(len(vocabulary))))
    return MaskedModel(network, vocabulary, network.initial_weights(counts, seed))


def _sum_token_counts(counts_df: DataFrame) -> DataFrame:
    return save_intermediate(
        counts_df.groupBy("token").agg(F.sum("uses").alias("uses"))
    )


def _count_subwords(
    subwords: np.ndarray, offsets: np.ndarray, word_counts: pa.Array
) -> Columns:
    tokens, codes = np.unique(subwords, return_inverse=True)
    return {
        "token": tokens,
        "uses": np.bincount(
            codes, word_counts.to_numpy()[offsets_to_row_indices(offsets)]
        ).astype(np.int64),
    }


def _get_top_tokens(counts_df: DataFrame, k: int) -> dict[str, int]:
    """Return the ``k`` most frequent tokens with their counts.

    A histogram gives the frequency cutoff first, so each task need not send its own top ``k`` tokens.
    """
    histogram = (
        save_intermediate(counts_df.groupBy("uses").count())
        .orderBy(F.desc("uses"))
        .limit(k)
        .collect()
    )
    cumulative_counts = zip(
        histogram, accumulate(n_tokens for _, n_tokens in histogram)
    )
    min_frequency = next(
        (row.uses for row, n_tokens in cumulative_counts if n_tokens >= k), 0
    )
    return dict(
        counts_df.filter(F.col("uses") >= min_frequency)
        .orderBy(F.desc("uses"), "token")
        .limit(k)
        .collect()
    )


def _train_round(
    round_df: DataFrame,
    n_shards: int,
    model: MaskedModel,
    mask_rate: float,
    seed: tuple,
) -> np.ndarray:
    network = model.network
    initial_weights = model.weights

    def train_shard(shard: pa.Table) -> Columns:
        shard_id = shard["shard"][0].as_py()
        sequence, positions = network.lay_out(
            *unpack_binary(shard.sort_by("key")["tokens"], np.uint16)
        )
        rng = np.random.default_rng([*seed, shard_id])
        masked_positions = rng.permutation(
            positions[rng.random(len(positions)) < mask_rate]
        )
        weights = network.trained(initial_weights, sequence, masked_positions)
        return {
            "shard": [shard_id],
            "examples": [len(masked_positions)],
            "weights": [weights.tobytes()],
        }

    replicas_df = map_groups(round_df.groupBy("shard"), train_shard, _REPLICA_SCHEMA)
    while n_shards > 1:
        regrouped_df = replicas_df.withColumn(
            "shard", F.floor(F.col("shard") / _AVERAGING_FAN_IN)
        )
        replicas_df, n_shards = map_groups(
            regrouped_df.groupBy("shard"), _average_replicas, _REPLICA_SCHEMA
        ), math.ceil(n_shards / _AVERAGING_FAN_IN)
    return next(
        (np.frombuffer(row.weights, np.float32) for row in replicas_df.collect()),
        initial_weights,
    )


def _average_replicas(copies: pa.Table) -> Columns:
    example_counts = np.maximum(copies["examples"].to_numpy(), 1)
    mean = np.average(
        unpack_binary(copies["weights"], np.float32)[0].reshape(len(copies), -1),
        axis=0,
        weights=example_counts,
    )
    weights = mean.astype(np.float32).tobytes()
    return {
        "shard": [copies["shard"][0].as_py()],
        "examples": [example_counts.sum()],
        "weights": [weights],
    }
