"""Predict delay probability by route, stop and hour of day, for planning journeys days ahead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.functions.ratios import clamp
from lateline.models.evaluation import Backtest, evaluate, with_holdout_start_date
from lateline.models.offsets import Level, OffsetModel, fit_delay_rate_model
from lateline.operators.observations import filter_dated_observations
from lateline.sources.scratch import materialize

JOURNEY_KEY = ("route_id", "stop_id", "hour_of_day")

_DEFAULT_RISK = 0.5
_LEVELS = (
    Level(("route_id",), prior=2),
    Level(("hour_of_day",), prior=10),
    Level(("route_id", "stop_id"), prior=12),
)


def train(silver: DataFrame, path: str) -> OffsetModel:
    """Train on all dates and save the model under ``path``."""
    return fit_delay_rate_model(
        materialize(_aggregate_daily_journeys(silver)), _LEVELS, path
    )


def predict(model: OffsetModel, journeys: DataFrame) -> DataFrame:
    """Add ``risk`` (0 to 1) to rows with a route, stop and UTC hour of day, including keys unseen in training."""
    risk = F.coalesce(clamp(F.col("estimate"), 0.0, 1.0), F.lit(_DEFAULT_RISK))
    return model.score(journeys).select(*journeys.columns, risk.alias("risk"))


def backtest(silver: DataFrame, path: str) -> Backtest:
    """Fit on all but the last week and compare against a baseline that predicts the overall delay rate."""
    daily_df, holdout_start = with_holdout_start_date(_aggregate_daily_journeys(silver))
    is_holdout = F.col("poll_date") >= holdout_start
    model = fit_delay_rate_model(daily_df.filter(~is_holdout), _LEVELS, path)
    count_aggs = [F.sum(name).alias(name) for name in ("observations", "delayed_count")]
    predictions_df = predict(
        model, daily_df.filter(is_holdout).groupBy(*JOURNEY_KEY).agg(*count_aggs)
    )
    baseline_risk = F.lit(_DEFAULT_RISK if model.base is None else model.base)
    return evaluate(
        model,
        predictions_df,
        "mean squared error",
        _brier_score(F.col("risk")),
        _brier_score(baseline_risk),
    )


def _aggregate_daily_journeys(silver: DataFrame) -> DataFrame:
    observations_df = filter_dated_observations(silver).withColumn(
        "hour_of_day", F.hour("ingested_at")
    )
    return observations_df.groupBy(*JOURNEY_KEY, "poll_date").agg(
        F.count("*").alias("observations"),
        F.count_if("is_delayed").alias("delayed_count"),
    )


def _brier_score(risk: Column) -> Column:
    """Compute the mean squared error over individual binary outcomes from their aggregated counts."""
    delayed_count = F.col("delayed_count")
    on_time_count = F.col("observations") - F.col("delayed_count")
    return F.sum(delayed_count * (1 - risk) ** 2 + on_time_count * risk**2) / F.sum(
        "observations"
    )
