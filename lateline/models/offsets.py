"""An additive model whose parameters are tables: a base value plus an offset for each level's group.

Routes, stops and trips have too high a cardinality to index as features on one machine. Fitting is an aggregation
and scoring is a join, so the model scales with the network. Each level is fitted to the residuals of the earlier
levels and shrunk towards 0 for small samples; an unseen group falls back to the coarser levels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateline.operators.hot_groups import join_lookup_table
from lateline.sources.files import UniqueFolder, StoragePath

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Level:
    """Grouping keys and shrinkage for one level. A group's offset is halved when its sample size equals ``prior``."""

    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class Offsets:
    """The saved lookup table for one level: its key columns and their ``offset``."""

    rows: DataFrame
    file_bytes: int

    @classmethod
    def read(
        cls, spark: SparkSession, folder: StoragePath, schema: StructType
    ) -> "Offsets":
        return cls(spark.read.schema(schema).parquet(str(folder)), folder.size())

    def added_to(self, scored_df: DataFrame) -> DataFrame:
        join_keys = [name for name in self.rows.columns if name != "offset"]
        estimate = F.col("estimate") + F.coalesce("offset", F.lit(0.0))
        return (
            join_lookup_table(scored_df, self.rows, join_keys, self.file_bytes)
            .withColumn("estimate", estimate)
            .drop("offset")
        )


@dataclass(frozen=True)
class OffsetModel:
    """A fitted additive model. ``base`` is None if there was no training data."""

    folder: StoragePath
    base: float | None
    levels: tuple[Offsets, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: Column,
        levels: Sequence[Level],
        center_fn: Callable[[Column], Column],
        sample_size: Column,
        path: str,
    ) -> "OffsetModel":
        """Fit the model and save it in a new folder under ``path``.

        ``center_fn`` is the aggregate that minimizes the loss: a mean for squared error, a median for absolute
        error. ``sample_size`` is the aggregate that counts a group's independent examples.
        """
        spark = train_df.sparkSession
        folder = UniqueFolder(spark, path, "fit")
        model = cls(
            folder, train_df.agg(center_fn(label).cast("double")).first()[0], ()
        )
        for index, level in enumerate(levels):
            offset = (
                center_fn(label - F.col("estimate"))
                * sample_size
                / (sample_size + level.prior)
            )
            offsets_df = (
                model.score(train_df).groupBy(*level.keys).agg(offset.alias("offset"))
            )
            level_path = folder / f"level-{index}"
            offsets_df.write.parquet(str(level_path))
            model = cls(
                folder,
                model.base,
                (*model.levels, Offsets.read(spark, level_path, offsets_df.schema)),
            )
        schemas = [offsets.rows.schema.jsonValue() for offsets in model.levels]
        (folder / _METADATA_FILE).write_json({"base": model.base, "levels": schemas})
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        """Load the latest complete model under ``path``."""
        root = StoragePath(spark, path)
        for folder in (root / name for name in reversed(root.names())):
            if (folder / _METADATA_FILE).exists():
                metadata = (folder / _METADATA_FILE).read_json()
                schemas = enumerate(map(StructType.fromJson, metadata["levels"]))
                levels = (
                    Offsets.read(spark, folder / f"level-{index}", schema)
                    for index, schema in schemas
                )
                return cls(folder, metadata["base"], tuple(levels))
        raise FileNotFoundError(f"no fitted model below {path}")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``estimate`` to ``df``, which must have every level's keys. The estimate is null only if ``base`` is."""
        scored_df = df.withColumn("estimate", F.lit(self.base).cast("double"))
        for offsets in self.levels:
            scored_df = offsets.added_to(scored_df)
        return scored_df


def fit_delay_rate_model(
    daily_df: DataFrame, levels: Sequence[Level], path: str
) -> OffsetModel:
    """Fit a delay rate model on rows with ``poll_date``, ``observations`` and ``delayed_count``.

    Polls on the same day are highly correlated, so sample size is counted in days rather than rows.
    """
    delay_rate = F.col("delayed_count") / F.col("observations")
    return OffsetModel.fit(
        daily_df, delay_rate, levels, observed_mean, F.count_distinct("poll_date"), path
    )


def median(values: Column) -> Column:
    """Approximate the median, which minimizes absolute error. The sketch bounds memory regardless of group size."""
    return F.percentile_approx(values, 0.5)


def observed_mean(values: Column) -> Column:
    """Compute the mean weighted by ``observations``, which minimizes squared error."""
    return F.try_divide(F.sum(values * F.col("observations")), F.sum("observations"))
