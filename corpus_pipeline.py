"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the corpus directory containing the labels and the
benchmark. All but the last return exactly the ``documents`` columns. Null and empty texts are never treated as
duplicates, leaks or secrets and take up no slot in the mixture; texts are never truncated; and empty input produces
empty output. The operators in ``lateline.llm`` document how they handle other nulls, ties and duplicate rows.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.llm import corpus
from lateline.llm.decontamination import drop_leaks
from lateline.llm.jaccard_join import drop_near_duplicates
from lateline.llm.mixing import mix_sources, temperature_weighting
from lateline.llm.queries import MIX_TEMPERATURE, TOXICITY_THRESHOLD
from lateline.llm.secret_scan import redact_secrets
from lateline.llm.toxicity import drop_toxic, fit_toxicity
from lateline.sources.files import StoragePath
from lateline.sources.scratch import create_scratch_folder

# Marker file that Spark adds to an output directory once the write completes.
_SUCCESS_MARKER = "_SUCCESS"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop likely toxic ones. Without labels, drop nothing."""
    model = fit_toxicity(
        docs, corpus.read_labels(spark, sf_dir).filter(~corpus.is_held_out())
    )
    return drop_toxic(docs.select(*corpus.DOCUMENT_COLUMNS), model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(docs.select(*corpus.DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return drop_leaks(
        docs.select(*corpus.DOCUMENT_COLUMNS), corpus.read_benchmark(spark, sf_dir)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted texts. No documents are dropped."""
    redacted_df = redact_secrets(docs.select(*corpus.DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*corpus.DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources in blocks, weighted by the square root of their size. ``n_chars`` is the chunk length."""
    chunks_df = mix_sources(
        docs.select(*corpus.DOCUMENT_COLUMNS), temperature_weighting(MIX_TEMPERATURE)
    )
    return chunks_df.withColumn("n_chars", F.col("end") - F.col("start"))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the mixture.

    Each stage's output is written as Parquet under the stage name and read back by the next. ``output_dir`` defaults
    to a new directory in the cluster's shared storage. If it contains an earlier run, ``FileExistsError`` is raised
    unless ``resume`` is set. Resuming reuses the output of completed stages, so the input must be unchanged.
    """
    root = (
        StoragePath(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    if not resume and any((root / name).exists() for name, _ in STAGES):
        raise FileExistsError(f"{root} holds an earlier run")
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = _resolve_stage_path(root, name)
        if not stage_path.exists():
            stage(spark, docs, sf_dir).write.parquet(str(stage_path))
        docs = spark.read.parquet(str(stage_path))
    return docs


def _resolve_stage_path(root: StoragePath, name: str) -> StoragePath:
    """Return the path of the stage's completed output, or the next unused path. Failed attempts are left untouched."""
    attempt_paths = (
        root / (name if attempt == 1 else f"{name}-{attempt}") for attempt in count(1)
    )
    return next(
        path
        for path in attempt_paths
        if not path.exists() or (path / _SUCCESS_MARKER).exists()
    )
