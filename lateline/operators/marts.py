"""The four Gold marts: delay by route, delay by hour of day, worst stops, and the network summary.

Marts are built from *totals*: partial aggregates (integer counts, sums and maxima) that can be merged in any
order and at any grain. Each staged row maps to the totals of a single observation. Full builds, the shared
pre-aggregate, streams and incremental merges therefore use the same code and give identical rounded results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.functions.delays import MINOR, MODERATE, SEVERE
from lateline.functions.ratios import rounded_percent, rounded_ratio
from lateline.schemas import ID_COLUMNS

_LATE_CATEGORIES = (SEVERE, MODERATE, MINOR)
_ADDITIVE_COLUMNS = ("observed", "delayed", *_LATE_CATEGORIES, "measured", "hundredths")

# Maps each id column to the summary column that holds its distinct count.
DISTINCT_COUNTS = {
    "trip_id": "total_trips",
    "route_id": "total_routes",
    "stop_id": "total_stops",
}


def to_delay_totals(staged: DataFrame) -> DataFrame:
    """Convert each staged row to single-observation totals by ids and hour, with delays in hundredths of a minute."""
    delay_hundredths = F.rint(F.col("delay_minutes") * 100).try_cast("bigint")
    return staged.select(
        *ID_COLUMNS,
        F.hour("ingested_at").alias("hour_of_day"),
        F.lit(1).alias("observed"),
        _indicator(F.col("is_delayed")).alias("delayed"),
        *(
            _indicator(F.col("delay_category") == name).alias(name)
            for name in _LATE_CATEGORIES
        ),
        _indicator(delay_hundredths.isNotNull()).alias("measured"),
        delay_hundredths.alias("hundredths"),
        delay_hundredths.alias("max_hundredths"),
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("max_hundredths").alias("max_hundredths"),
    ]


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals to one row per key combination."""
    return totals.groupBy(*keys).agg(*rollup_aggregates())


def pre_aggregate(totals: DataFrame) -> DataFrame:
    """Pre-aggregate totals for all four marts in one pass. Output size scales with the network, not the poll count.

    Rows with a null ``trip_id`` hold the totals per route, stop and hour. The remaining rows only list the
    distinct trips for ``delay_summary`` to count, and their measures are null.
    """
    grain = ["route_id", "stop_id", "hour_of_day"]
    grouped = totals.groupingSets([grain, ["trip_id"]], *grain, "trip_id").agg(
        *rollup_aggregates()
    )
    is_total = F.col("trip_id").isNull()
    return grouped.withColumns(
        {
            name: F.when(is_total, F.col(name))
            for name in (*_ADDITIVE_COLUMNS, "max_hundredths")
        }
    )


def delay_by_route(totals: DataFrame) -> DataFrame:
    """Return one row per route, ordered by mean delay descending. ``total_stops`` counts observations."""
    mart = roll_up(totals, "route_id").select("route_id", *route_metrics())
    return mart.orderBy(F.desc_nulls_last("avg_delay_minutes"), "route_id")


def route_metrics() -> list[Column]:
    """Return the route mart's metric columns, derived from per-route totals."""
    return [
        F.col("observed").alias("total_stops"),
        F.col("delayed").alias("delayed_stops"),
        _mean_minutes().alias("avg_delay_minutes"),
        _max_minutes().alias("max_delay_minutes"),
        _rate("delayed").alias("delay_rate_pct"),
        *(F.col(name).alias(f"{name}_count") for name in _LATE_CATEGORIES),
    ]


def delay_by_hour(totals: DataFrame) -> DataFrame:
    """Return one row per polled UTC hour of day, across all dates. Invalid timestamps form a null hour, sorted last."""
    mart = roll_up(totals, "hour_of_day").select(
        "hour_of_day",
        F.col("observed").alias("total_stops"),
        F.col("delayed").alias("delayed_stops"),
        _mean_minutes().alias("avg_delay_minutes"),
        _rate("delayed").alias("delay_rate_pct"),
    )
    return mart.orderBy(F.asc_nulls_last("hour_of_day"))


def worst_stops(
    totals: DataFrame,
    by: str = "avg_delay_minutes",
    min_observations: int = 10,
    limit: int = 100,
) -> DataFrame:
    """Return the top stop and route pairs ranked on the ``by`` column, requiring at least ``min_observations``."""
    stop_route_totals = roll_up(totals, "stop_id", "route_id").filter(
        F.col("observed") >= min_observations
    )
    mart = stop_route_totals.select(
        "stop_id",
        "route_id",
        F.col("observed").alias("total_observations"),
        _mean_minutes().alias("avg_delay_minutes"),
        _max_minutes().alias("max_delay_minutes"),
        F.col(SEVERE).alias("severe_count"),
        _rate(SEVERE).alias("severe_rate_pct"),
    )
    return mart.orderBy(F.desc_nulls_last(by), "stop_id", "route_id").limit(limit)


def delay_summary(totals: DataFrame) -> DataFrame:
    """Return a single-row network summary. Here ``total_stops`` is the exact count of distinct stops."""
    distinct_counts = [
        F.count_distinct(column).alias(name) for column, name in DISTINCT_COUNTS.items()
    ]
    return select_summary_metrics(totals.agg(*rollup_aggregates(), *distinct_counts))


def select_summary_metrics(network_totals: DataFrame) -> DataFrame:
    """Derive the summary metrics from network totals and distinct counts.

    With no observations, only the record count and distinct counts are non-null.
    """
    return network_totals.select(
        F.coalesce("observed", F.lit(0)).alias("total_records"),
        *DISTINCT_COUNTS.values(),
        _mean_minutes().alias("overall_avg_delay_minutes"),
        *(
            F.col(name).alias(f"total_{name}")
            for name in ("delayed", *_LATE_CATEGORIES)
        ),
        _rate("delayed").alias("overall_delay_rate_pct"),
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _mean_minutes() -> Column:
    return rounded_ratio(F.col("hundredths"), F.col("measured") * 100)


def _max_minutes() -> Column:
    return F.col("max_hundredths") / 100


def _rate(count_column: str) -> Column:
    return rounded_percent(F.col(count_column), F.col("observed"))
