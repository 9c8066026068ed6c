"""Named queries over a data folder that fit a model, save it in a scratch lake and return its results."""

from pyspark.sql import DataFrame, SparkSession

from lateline.models import (
    delay_risk,
    disruptions,
    route_clusters,
    route_forecast,
    trip_end,
)
from lateline.plans.lake import Lake
from lateline.sources import dataset


def trip_end_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual final delay of each trip in the last week."""
    path = Lake.scratch(spark).backtest("trip_end")
    return trip_end.backtest(dataset.silver(data_dir).read(spark), path).predictions


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted delay probability and observed counts per route, stop and hour for the last week."""
    path = Lake.scratch(spark).backtest("delay_risk")
    return delay_risk.backtest(dataset.silver(data_dir).read(spark), path).predictions


def route_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual delay rate per route and day for the last week."""
    path = Lake.scratch(spark).backtest("route_forecast")
    return route_forecast.backtest(
        dataset.silver(data_dir).read(spark), path
    ).predictions


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by their hourly delay profile."""
    centroids_table = Lake.scratch(spark).maintained(
        spark, route_clusters.CLUSTER_PROFILES
    )
    return route_clusters.cluster_routes(
        dataset.silver(data_dir).read(spark), centroids_table
    )


def disruption_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous delay events that span several routes and stops, with their likely origin."""
    path = Lake.scratch(spark).model(disruptions.BASELINE_DELAYS)
    return disruptions.find_disruptions(dataset.silver(data_dir).read(spark), path)
