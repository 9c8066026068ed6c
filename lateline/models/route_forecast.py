"""Forecast each route's daily delay rate from its history and the day type (weekday or weekend)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.functions.ratios import clamp, percent
from lateline.models.evaluation import (
    HOLDOUT_DAYS,
    Backtest,
    evaluate,
    with_holdout_start_date,
)
from lateline.models.offsets import (
    Level,
    OffsetModel,
    fit_delay_rate_model,
    observed_mean,
)
from lateline.operators.observations import aggregate_daily_route_delays
from lateline.sources.scratch import materialize

_LEVELS = (Level(("route_id",), prior=2), Level(("is_weekend",), prior=10))


def train(silver: DataFrame, path: str) -> OffsetModel:
    """Train on all dates and save the model under ``path``."""
    return _fit(materialize(aggregate_daily_route_delays(silver)), path)


def predict(
    model: OffsetModel, first_date: Column, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return ``forecast_rate_pct`` for each route seen in training, for ``days`` days starting at ``first_date``."""
    dates = F.explode(F.sequence(first_date, F.date_add(first_date, days - 1))).alias(
        "forecast_date"
    )
    route_dates_df = (
        model.levels[0]
        .rows.select("route_id", dates)
        .withColumn("is_weekend", _is_weekend("forecast_date"))
    )
    rate_pct = 100 * clamp(F.col("estimate"), 0.0, 1.0)
    return model.score(route_dates_df).select(
        "route_id", "forecast_date", rate_pct.alias("forecast_rate_pct")
    )


def backtest(silver: DataFrame, path: str) -> Backtest:
    """Forecast the last week from earlier dates and compare against a baseline that predicts the overall delay rate."""
    daily_df, holdout_start = with_holdout_start_date(
        aggregate_daily_route_delays(silver)
    )
    model = _fit(daily_df.filter(F.col("poll_date") < holdout_start), path)
    actuals_df = daily_df.withColumnRenamed("poll_date", "forecast_date")
    joined_df = predict(model, holdout_start).join(
        actuals_df, ["route_id", "forecast_date"], "left"
    )
    predictions_df = joined_df.select(
        "route_id",
        "forecast_date",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        percent(F.col("delayed_count"), F.col("observations")).alias("actual_rate_pct"),
        "forecast_rate_pct",
    )
    forecasts = (F.col("forecast_rate_pct"), 100 * F.lit(model.base).cast("double"))
    errors = [
        observed_mean((F.col("actual_rate_pct") - forecast) ** 2)
        for forecast in forecasts
    ]
    return evaluate(model, predictions_df, "mean squared error", *errors)


def _fit(days: DataFrame, path: str) -> OffsetModel:
    return fit_delay_rate_model(
        days.withColumn("is_weekend", _is_weekend("poll_date")), _LEVELS, path
    )


def _is_weekend(date_col: str) -> Column:
    return F.weekday(date_col) >= 5
