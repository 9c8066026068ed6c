"""Readers for the tables in a corpus directory. Each table is a Parquet file or directory with a fixed name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.llm.tasks import MIB
from lateline.sources.files import StoragePath

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SMALL_FILE_BYTES = 64 * MIB


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A small file loads in a single task, so repartition it to about one partition per MiB."""
    path = StoragePath(spark, f"{data_dir}/documents.parquet")
    df = spark.read.parquet(str(path))
    if path.is_file() and 2 * MIB <= path.size() <= _SMALL_FILE_BYTES:
        return df.repartition(
            min(path.size() // MIB, spark.sparkContext.defaultParallelism), "doc_id"
        )
    return df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels (``doc_id, quality, toxic``), which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id, text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings (``vec_id, embedding``)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents excluded from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
