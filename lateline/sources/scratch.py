"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lateline.sources.files import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lateline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> UniqueFolder:
    """Return a unique scratch folder under the checkpoint directory."""
    return UniqueFolder(spark, get_checkpoint_dir(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read several times, computing it once and truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the materialized DataFrame, followed by the aggregate values observed while writing it."""
    observation = Observation()
    metric_exprs = {f"figure_{index}": expr for index, expr in enumerate(aggregates)}
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in metric_exprs)


def as_scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write the rows to Parquet and read them back.

    This enables column pruning and gives the planner the actual size instead of an estimate, so it can
    broadcast a small table and shuffle a large one.
    """
    path = str(create_scratch_folder(rows.sparkSession, "table"))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
