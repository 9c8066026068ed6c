"""Named queries that compare the observations in a data directory with the timetable."""

from pyspark.sql import DataFrame, SparkSession

from lateline.sources import dataset
from lateline.timetable import headways, missed, stop_times, transfers, unnamed


def actual_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled stop time with its actual arrival, forward-filling delays to stops missing from the feed."""
    return stop_times.compute_actual_arrivals(
        dataset.timetable_table(data_dir).read(spark),
        dataset.silver(data_dir).read(spark),
    )


def missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled trips that never appeared in the feed, with the number of polls during each scheduled run."""
    return missed.find_missed_trips(
        dataset.timetable_table(data_dir).read(spark),
        dataset.silver(data_dir).read(spark),
    )


def unnamed_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching scheduled trip for each observation without a trip id."""
    return unnamed.match_unnamed_trips(
        dataset.silver(data_dir).read(spark),
        dataset.timetable_table(data_dir).read(spark),
    )


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often delays cause missed connections, per stop and route pair."""
    return transfers.compute_transfer_outcomes(actual_stop_times(spark, data_dir))


def headway_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each route's headways are adherent, bunched or gapped."""
    return headways.compute_headway_adherence(actual_stop_times(spark, data_dir))
