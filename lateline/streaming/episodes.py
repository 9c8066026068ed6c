"""Incremental sessionization of each route's severe delays into episodes, so that one incident raises one alert.

Spark's session windows need a watermark or a full rewrite per batch, and send an entire route to one task.
Instead, the state holds a *partial episode* per route, time slot and trip. Stored partials are merged into episodes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateline.functions.delays import is_severe
from lateline.functions.times import time_bucket_start
from lateline.operators.observations import filter_dated_observations
from lateline.operators.sessions import with_sessions
from lateline.plans.lake import Lake
from lateline.sources.versioned import VersionedTable
from lateline.streaming.runner import start_update_stream

EPISODES = "severe_episodes"
EPISODE_GAP = timedelta(minutes=10)

_PARTIAL_EPISODE_KEY = ("route_id", "slot", "poll_date", "trip_id")


def start_episodes(
    silver: DataFrame,
    lake: Lake,
    every: str | None = None,
    gap: timedelta = EPISODE_GAP,
) -> StreamingQuery:
    """Track episodes, which end when a route has no severe row for longer than ``gap``. Late rows can merge them."""
    severe_df = (
        filter_dated_observations(silver)
        .filter(is_severe())
        .withColumn("slot", time_bucket_start(F.col("ingested_at"), gap))
    )
    updates_df = severe_df.groupBy(*_PARTIAL_EPISODE_KEY).agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count("*").alias("observations"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
    partials = lake.maintained(
        silver.sparkSession, f"{EPISODES}_pieces", day_of="poll_date"
    )
    episodes = lake.maintained(silver.sparkSession, EPISODES, day_of="last_seen")
    partials.create(updates_df.schema)
    episodes.create(_merge_partial_episodes(partials.read(), gap).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if days := partials.upsert(batch_df, _PARTIAL_EPISODE_KEY):
            _recompute_episodes(episodes, partials, _expand_days_by_gap(days, gap), gap)

    return start_update_stream(
        updates_df, process_batch, lake.progress(EPISODES), every
    )


def _expand_days_by_gap(days: list[str], gap: timedelta) -> set[str]:
    """Return the given days plus the surrounding days that an episode could extend into."""
    offsets = range(-gap.days - 1, gap.days + 2)
    return {
        str(date.fromisoformat(day) + timedelta(offset))
        for day in days
        for offset in offsets
    }


def _recompute_episodes(
    episodes: VersionedTable,
    partials: VersionedTable,
    changed_days: set[str],
    gap: timedelta,
) -> None:
    """Recompute the episodes that overlap the changed days, using the partials from every day they span."""
    span = F.sequence(
        F.col("first_seen").cast("date"), F.col("last_seen").cast("date")
    ).cast("array<string>")
    is_affected = F.arrays_overlap(span, F.lit(sorted(changed_days)))
    earliest_day = min(changed_days)
    affected_df = episodes.read(
        [day for day in episodes.days() if day >= earliest_day]
    ).filter(is_affected)
    days = changed_days | {
        day for (day,) in affected_df.select(F.explode(span)).distinct().collect()
    }
    recomputed_df = _merge_partial_episodes(partials.read(days), gap).filter(
        is_affected
    )
    episodes.replace(
        recomputed_df.unionByName(episodes.read(days).filter(~is_affected)), days
    )


def _merge_partial_episodes(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    by_session = with_sessions(partials_df, "route_id", gap).groupBy(
        "route_id", "session"
    )
    return by_session.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        F.count_distinct("trip_id").alias("trips"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    ).drop("session")
