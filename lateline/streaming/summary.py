"""The streaming summary mart, with exact distinct counts, which Spark's streaming aggregations do not support.

The state holds one small entry for each trip, route and stop, plus one for the network totals. Each batch's IDs
are added to a stored set, whose size is the distinct count. Adding an ID is idempotent, so it is safe to retry
a batch or even restart the stream from the beginning.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateline.operators import marts
from lateline.operators.staging import stage_silver
from lateline.plans.lake import Lake
from lateline.session import empty_dataframe
from lateline.sources.versioned import VersionedTable
from lateline.streaming.runner import start_update_stream

SUMMARY = "summary"

_NETWORK = "network"
_STATE_KEY = ["kind", "id"]


def start_summary(
    silver: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Initialize the single-row summary table if needed, and overwrite it after every batch."""
    spark = silver.sparkSession
    totals_df = marts.to_delay_totals(stage_silver(silver))
    table = lake.maintained(spark, SUMMARY)
    ids = lake.maintained(spark, f"{SUMMARY}_ids", bucket_of="id")
    updates_df = _aggregate_running_totals(totals_df)
    ids.create(updates_df.select(*_STATE_KEY).schema)
    if not table.exists():
        table.replace(marts.delay_summary(empty_dataframe(spark, totals_df.schema)))
    return start_update_stream(
        updates_df, partial(_refresh_summary, table, ids), lake.progress(SUMMARY), every
    )


def _aggregate_running_totals(df: DataFrame) -> DataFrame:
    """Aggregate totals per ``kind`` and ``id``. Unlike ``dropDuplicates``, this combines hot keys before shuffling."""
    kinds = [_NETWORK, *marts.DISTINCT_COUNTS]
    measures = [name for name in df.columns if name not in kinds]
    return marts.roll_up(
        df.withColumn(_NETWORK, F.lit("")).unpivot(measures, kinds, *_STATE_KEY),
        *_STATE_KEY,
    )


def _refresh_summary(
    table: VersionedTable, ids: VersionedTable, changed: DataFrame, _: int
) -> None:
    changed.persist()
    try:
        if changed.count():
            ids.merge(
                changed.select(*_STATE_KEY).join(ids.read(), _STATE_KEY, "left_anti"),
                DataFrame.unionByName,
            )
            network_df = changed.filter(F.col("kind") == _NETWORK).unionByName(
                ids.read(), allowMissingColumns=True
            )
            id_counts = [
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in marts.DISTINCT_COUNTS.items()
            ]
            table.replace(
                marts.select_summary_metrics(
                    network_df.agg(*marts.rollup_aggregates(), *id_counts)
                )
            )
    finally:
        changed.unpersist()
