"""Named queries over a data directory, covering trips, segments and delay propagation through the network."""

from pyspark.sql import DataFrame, SparkSession

from lateline.network import knock_on, route_effects, segments, service, trips
from lateline.sources import dataset


def trip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip run with its time span and its first, last and maximum delay."""
    return trips.sessionize_trip_runs(dataset.silver(data_dir).read(spark))


def final_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's punctuality based on final delays with its punctuality across all polls."""
    return trips.compare_final_and_polled_delays(dataset.silver(data_dir).read(spark))


def delay_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each call's delay estimate with its validity interval."""
    return trips.build_estimate_history(dataset.silver(data_dir).read(spark))


def estimate_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of the feed's estimates by lead time to the final report."""
    return trips.compute_estimate_errors(dataset.silver(data_dir).read(spark))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay gained or recovered between each pair of consecutive stops."""
    return segments.compute_segment_delay_gains(dataset.silver(data_dir).read(spark))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the segments where vehicles regularly lose time."""
    return segments.find_congestion_zones(dataset.silver(data_dir).read(spark))


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's PageRank centrality in the graph of delayed traffic."""
    return segments.compute_delay_centrality(dataset.silver(data_dir).read(spark))


def downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops reachable from the 100 most delayed stops, with their distance in hops."""
    return segments.find_downstream_stops(dataset.silver(data_dir).read(spark))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's delays in the 15 minutes after a severe delay with those at all other times."""
    return knock_on.compute_knock_on_by_stop(dataset.silver(data_dir).read(spark))


def route_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean delay, adjusted for the hours in which it operates."""
    return route_effects.compute_hour_adjusted_delays(
        dataset.silver(data_dir).read(spark)
    )


def route_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of hourly mean delays between routes that share a stop."""
    return route_effects.compute_neighbour_correlations(
        dataset.silver(data_dir).read(spark)
    )


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's weekly share of calls between one minute early and five minutes late."""
    return service.compute_punctuality(dataset.silver(data_dir).read(spark))


def habitually_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled trips that end late on most runs."""
    return service.find_habitually_late_trips(dataset.silver(data_dir).read(spark))


def timetable_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's running time shortfall or slack by period of the day."""
    return service.compute_running_time_shortfalls(dataset.silver(data_dir).read(spark))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's vehicle bunching rate and excess passenger wait time."""
    return service.compute_headway_regularity(dataset.silver(data_dir).read(spark))
