"""Predict a trip's final delay from its first poll.

The feed's estimate for the furthest stop in that poll is the starting point. The model learns the median
additional delay at three levels: route, route and stop, and trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.models.evaluation import Backtest, evaluate, with_holdout_start_date
from lateline.models.offsets import Level, OffsetModel, median
from lateline.operators.observations import filter_sequenced_observations
from lateline.sources.scratch import materialize

_LEVELS = (
    Level(("route_id", "has_outlook"), prior=2),
    Level(("route_id", "has_outlook", "stop_id"), prior=4),
    Level(("trip_id", "has_outlook"), prior=8),
)


def build_daily_trip_features(silver: DataFrame) -> DataFrame:
    """Build one row per trip and date. Only ``last_delay_seconds`` and ``was_followed`` use polls after the first."""
    ingested_at = F.col("ingested_at")
    stop_sequence = F.col("stop_sequence").cast("bigint")
    delay = F.col("delay_seconds")
    delay_desc = -delay.cast("bigint")
    first_stop = F.min(
        F.struct(ingested_at, stop_sequence, delay_desc, delay, "route_id", "stop_id")
    )
    # A delay of 0 often just means a missing arrival, so prefer any nonzero estimate.
    furthest_stop = F.min(
        F.struct(ingested_at, delay == 0, -stop_sequence, delay_desc, delay)
    )
    return (
        filter_sequenced_observations(silver)
        .groupBy("trip_id", "poll_date")
        .agg(
            first_stop["route_id"].alias("route_id"),
            first_stop["stop_id"].alias("stop_id"),
            first_stop["delay_seconds"].alias("first_delay_seconds"),
            furthest_stop["delay_seconds"].alias("outlook_seconds"),
            (furthest_stop["delay_seconds"] != 0).alias("has_outlook"),
            F.max(F.struct(ingested_at, stop_sequence, delay))["delay_seconds"].alias(
                "last_delay_seconds"
            ),
            (F.min(ingested_at) < F.max(ingested_at)).alias("was_followed"),
        )
    )


def train(silver: DataFrame, path: str) -> OffsetModel:
    """Train on all trips observed in multiple polls and save the model under ``path``."""
    return _fit(materialize(build_daily_trip_features(silver)), path)


def predict(model: OffsetModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to ``build_daily_trip_features`` output. An empty model predicts the first delay."""
    predicted_delay = F.coalesce(
        F.col("outlook_seconds") + F.col("estimate"),
        F.col("first_delay_seconds").cast("double"),
    )
    return model.score(trips).select(
        *trips.columns, predicted_delay.alias("predicted_seconds")
    )


def backtest(silver: DataFrame, path: str) -> Backtest:
    """Fit on all but the last week and compare against a baseline that predicts each trip's first delay."""
    trips, holdout_start = with_holdout_start_date(build_daily_trip_features(silver))
    is_holdout = F.col("poll_date") >= holdout_start
    model = _fit(trips.filter(~is_holdout), path)
    predictions_df = predict(
        model, trips.filter(is_holdout & F.col("was_followed"))
    ).select(
        "trip_id",
        "poll_date",
        "first_delay_seconds",
        "last_delay_seconds",
        "predicted_seconds",
    )
    actual_delay = F.col("last_delay_seconds").cast("double")
    errors = [
        F.avg(F.abs(actual_delay - F.col(prediction_col)))
        for prediction_col in ("predicted_seconds", "first_delay_seconds")
    ]
    return evaluate(model, predictions_df, "mean absolute error", *errors)


def _fit(trips: DataFrame, path: str) -> OffsetModel:
    additional_delay = F.col("last_delay_seconds").cast("double") - F.col(
        "outlook_seconds"
    )
    return OffsetModel.fit(
        trips.filter("was_followed"),
        additional_delay,
        _LEVELS,
        median,
        F.count("*"),
        path,
    )
