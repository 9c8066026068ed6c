"""Analysis commands: run named queries, show stored results, and train and apply models."""

from datetime import date

from pyspark.sql import functions as F

from lateline.cli.options import LAKE_OPTIONS, OUTPUT_OPTIONS, SOURCE_OPTIONS, Context
from lateline.models import (
    delay_risk,
    disruptions,
    route_clusters,
    route_forecast,
    trip_end,
)
from lateline.models.offsets import OffsetModel
from lateline.named_queries import named_queries
from lateline.plans import gold

_MODELS = {
    "trip_end": trip_end,
    "delay_risk": delay_risk,
    "route_forecast": route_forecast,
}
_PLAIN_TABLES = (
    "failed_snapshots",
    "faulty_messages",
    "rejected_rows",
    "live_silver",
    "unique_records",
)


def query(context: Context) -> None:
    """Run a named query on a lake or another data directory without modifying it."""
    context.emit(
        named_queries()[context.options.name](context.spark, context.options.data)
    )


def show(context: Context) -> None:
    """Show a published mart, the check report, a quarantine table, or a table maintained by merge or live."""
    spark = context.spark
    lake = context.lake
    name = context.options.table
    if name in (*gold.MARTS, gold.CHECK_REPORT):
        lake.gold.create(spark)
        lake.gold.declare_table(spark, name)
        context.emit(lake.gold.read(spark, name))
    elif name in _PLAIN_TABLES:
        context.emit(getattr(lake, name).read(spark))
    else:
        context.emit(lake.maintained(spark, name).read())


def train(context: Context) -> None:
    """Backtest a model on the last week, then train it on all of Silver and save it."""
    name = context.options.model
    silver_df = context.silver()
    _MODELS[name].backtest(silver_df, context.lake.backtest(name))
    _MODELS[name].train(silver_df, context.lake.model(name))


def predict_trip_ends(context: Context) -> None:
    """Predict the final delay of each trip in Silver from its first poll."""
    features_df = trip_end.build_daily_trip_features(context.silver())
    context.emit(trip_end.predict(_load_model(context, "trip_end"), features_df))


def predict_risk(context: Context) -> None:
    """Predict the delay probability of each planned journey."""
    journeys_df = context.spark.read.parquet(context.options.journeys)
    context.emit(delay_risk.predict(_load_model(context, "delay_risk"), journeys_df))


def forecast(context: Context) -> None:
    """Forecast the daily delay rate of every route."""
    first_date = F.lit(context.options.first_date)
    days = context.options.days
    context.emit(
        route_forecast.predict(_load_model(context, "route_forecast"), first_date, days)
    )


def cluster_routes(context: Context) -> None:
    """Cluster routes by their time-of-day delay pattern and save each cluster's profile."""
    profiles_table = context.lake.maintained(
        context.spark, route_clusters.CLUSTER_PROFILES
    )
    context.emit(
        route_clusters.cluster_routes(
            context.silver(), profiles_table, context.options.clusters
        )
    )


def find_disruptions(context: Context) -> None:
    """Detect events in which several routes and stops had abnormal delays at the same time."""
    context.emit(
        disruptions.find_disruptions(
            context.silver(), context.lake.model(disruptions.BASELINE_DELAYS)
        )
    )


def _load_model(context: Context, name: str) -> OffsetModel:
    return OffsetModel.load(context.spark, context.lake.model(name))


_QUERY_OPTIONS = {
    "name": dict(
        choices=list(named_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "data": dict(metavar="DIR", help="the data folder"),
}
_TABLE_OPTIONS = {
    "table": dict(
        help=f"such as {', '.join((*gold.MARTS, gold.CHECK_REPORT, *_PLAIN_TABLES))} or stop_board"
    )
}
_JOURNEY_OPTIONS = {
    "journeys": dict(
        metavar="PATH", help="Parquet rows with route_id, stop_id and hour_of_day"
    )
}
_DATE_OPTIONS = {
    "first_date": dict(type=date.fromisoformat, help="as YYYY-MM-DD"),
    "--days": dict(type=int, default=7, help="how many dates (default: %(default)s)"),
}
_CLUSTER_OPTIONS = {
    "--clusters": dict(
        type=int, default=4, help="how many groups (default: %(default)s)"
    )
}

COMMANDS = {
    query: _QUERY_OPTIONS | OUTPUT_OPTIONS,
    show: LAKE_OPTIONS | _TABLE_OPTIONS | OUTPUT_OPTIONS,
    train: LAKE_OPTIONS | SOURCE_OPTIONS | {"model": dict(choices=list(_MODELS))},
    predict_trip_ends: LAKE_OPTIONS | SOURCE_OPTIONS | OUTPUT_OPTIONS,
    predict_risk: LAKE_OPTIONS | _JOURNEY_OPTIONS | OUTPUT_OPTIONS,
    forecast: LAKE_OPTIONS | _DATE_OPTIONS | OUTPUT_OPTIONS,
    cluster_routes: LAKE_OPTIONS | SOURCE_OPTIONS | _CLUSTER_OPTIONS | OUTPUT_OPTIONS,
    find_disruptions: LAKE_OPTIONS | SOURCE_OPTIONS | OUTPUT_OPTIONS,
}
