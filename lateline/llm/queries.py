"""Queries that run each corpus operator over the full tables of a corpus directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.llm import corpus
from lateline.llm.decontamination import find_leaks
from lateline.llm.embedding_dedup import cluster_embeddings
from lateline.llm.jaccard_join import cluster_near_duplicates
from lateline.llm.language_id import fit_languages, identify_languages
from lateline.llm.mixing import MIX_COLUMNS, mix_sources, temperature_weighting
from lateline.llm.passage_dedup import remove_repeated_passages
from lateline.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from lateline.llm.secret_scan import PATTERNS, find_secrets
from lateline.llm.token_counts import count_tokens
from lateline.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.7
MIX_TEMPERATURE = 2.0
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential match counts per pattern, a digest of those matches, and all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return find_secrets(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        "secrets",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's naturalness with a masked language model trained on the same corpus."""
    docs = corpus.documents(spark, data_dir)
    scored_df = score_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items with their positions."""
    leaks_df = find_leaks(
        corpus.documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )
    n_items = F.size("leaks").cast("long")
    return leaks_df.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = corpus.documents(spark, data_dir).withColumn(
        "held_out", corpus.is_held_out()
    )
    predictions_df = identify_languages(
        docs, fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "lang_accepted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split's labels."""
    docs = corpus.documents(spark, data_dir)
    model = fit_toxicity(
        docs, corpus.read_labels(spark, data_dir).filter(~corpus.is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report their spans and source documents."""
    return remove_repeated_passages(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.size("passages") > 0).alias("has_repeats"),
        "n_removed_words",
        "n_words",
        F.array_distinct("passages.source_id").alias("source_doc_ids"),
        "passages",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return cluster_embeddings(corpus.embeddings(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return cluster_near_duplicates(corpus.documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training order of the corpus, weighting each source by the square root of its size."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs, temperature_weighting(MIX_TEMPERATURE)).select(
        "doc_id", "source", *MIX_COLUMNS, "text"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return count_tokens(corpus.documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
