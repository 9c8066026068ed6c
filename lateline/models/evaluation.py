"""Evaluate a model using the last week of data as a holdout set."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.models.offsets import OffsetModel
from lateline.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7


@dataclass(frozen=True)
class HoldoutMetrics:
    """The errors of a model and a naive baseline. Both are None if the holdout set is empty."""

    metric: str
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Backtest:
    """A model fitted on the dates before the holdout period, with its holdout predictions and error metrics."""

    model: OffsetModel
    predictions: DataFrame
    error: HoldoutMetrics


def with_holdout_start_date(df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with the start of the holdout period that ends on its latest ``poll_date``."""
    df, last_date = materialize_with_metrics(df, F.max("poll_date"))
    return df, F.date_sub(F.lit(last_date).cast("date"), HOLDOUT_DAYS - 1)


def evaluate(
    model: OffsetModel,
    predictions_df: DataFrame,
    metric: str,
    model_error: Column,
    baseline_error: Column,
) -> Backtest:
    """Materialize the predictions and compute both error aggregates. Log the errors and save them with the model."""
    predictions_df, *errors = materialize_with_metrics(
        predictions_df, model_error, baseline_error
    )
    holdout_metrics = HoldoutMetrics(metric, *errors)
    (model.folder / "held_out_error.json").write_json(asdict(holdout_metrics))
    log.info("%s: %s", model.folder, holdout_metrics)
    return Backtest(model, predictions_df, holdout_metrics)
