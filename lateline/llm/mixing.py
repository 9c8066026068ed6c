"""Mix data sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's texts are shuffled, concatenated and split into fixed-size blocks. Block ``k`` of a source with weight
``w`` is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``, and every slot is assigned to
the released block with the earliest deadline. No deadline is ever missed, so wherever training stops, each source is
less than one block away from its target share.

The schedule is periodic, with a period equal to the sum of the integer shares. One period is computed and broadcast,
and each block's slot is derived from it arithmetically, which avoids a global sort.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import integer_divide
from lateline.llm.tasks import save_intermediate
from lateline.operators.hot_groups import compute_band_offsets

Weights = Mapping[str | None, float]

MAX_SOURCES = 10_000
MIX_COLUMNS = (
    "slot",
    "slot_offset",
    "block",
    "release",
    "deadline",
    "weight",
    "epoch",
    "start",
    "end",
)

_WEIGHT_RESOLUTION = 100_000
_BANDS = 4096
_EPOCHS_PER_BATCH = 1024


def temperature_weighting(temperature: float) -> Callable[[Weights], Weights]:
    """Return a function mapping source sizes to weights: proportional at temperature 1, more uniform above it."""
    return lambda sizes: {
        source: size ** (1 / temperature) for source, size in sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights],
    block_chars: int = 8192,
    slots: int | None = None,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Mix sources into chunks whose ``text``, ordered by ``slot`` and ``slot_offset``, forms the training stream.

    ``weights`` maps each ``source`` to its target share of characters, or computes the shares from the source sizes.
    If ``slots`` is omitted, mixing continues until every source is fully consumed, so no text is dropped. An
    exhausted source starts a new ``epoch``, so every slot is filled. If ``max_epochs`` is set, a source stops after
    that many epochs and its remaining slots stay empty.

    Each chunk keeps the columns of its input row, with ``text`` sliced to the code points from ``start`` to ``end``,
    so a long text continues in its source's next block. It also gets its ``block`` index within the source, the
    block's ``release`` and ``deadline``, and the source's ``weight`` (exact for simple fractions, otherwise accurate
    to five decimal places). Existing columns with these names are overwritten.

    A null source is treated as a separate source with the key None. Null or empty texts and sources without a weight
    are skipped, and the weight of a source with no text is redistributed to the others. Duplicate rows are all
    scheduled. Deadline ties are broken by source name. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.drop(*MIX_COLUMNS).select(
        F.struct("*").alias("row"),
        F.xxhash64("source").alias("stream"),
        F.pmod(shuffle_key, F.lit(_BANDS)).alias("band"),
        shuffle_key.alias("lot"),
        F.length("text").cast("long").alias("size"),
    )
    rows = rows.filter(F.col("size") > 0)
    bands = save_intermediate(
        compute_band_offsets(
            rows.select("*", "row.source"), ["stream", "source"], F.col("size")
        )
    )
    sources = bands.filter(F.col("before_band") == 0).limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")
    weights = (
        weights({row.source: row.group_size for row in sources})
        if callable(weights)
        else weights
    )
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sources = [row for row in sources if weights.get(row.source)]
    sources.sort(key=lambda row: (row.source is not None, row.source))

    source_slots = build_fair_schedule(
        to_integer_weights([weights[row.source] for row in sources])
    )
    quotas = _compute_quotas(
        source_slots, [-(-row.group_size // block_chars) for row in sources], slots
    )
    budgets = [quota * block_chars for quota in quotas]
    if max_epochs is not None:
        budgets = [
            min(budget, max_epochs * row.group_size)
            for row, budget in zip(sources, budgets)
        ]
    plans, schedule = _build_plan_tables(
        docs.sparkSession, [row.stream for row in sources], source_slots, budgets
    )

    band_window = (
        Window.partitionBy("stream", "band")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rows.join(bands.drop("source"), ["stream", "band"]).withColumn(
        "offset", F.col("before_band") + F.sum("size").over(band_window) - F.col("size")
    )
    chunks = _split_into_blocks(
        with_offsets.join(F.broadcast(plans), "stream"), block_chars
    )
    return _assign_slots(chunks, schedule, period=max(1, sum(map(len, source_slots))))


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to proportional positive integers that sum to at most roughly ``_WEIGHT_RESOLUTION``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        _WEIGHT_RESOLUTION,
    )
    return [max(1, round(weight / total * period)) for weight in exact_weights]


def build_fair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period, using earliest-deadline-first scheduling."""
    period = sum(shares)
    source_slots = [[] for _ in shares]
    release_heap = [(0, source) for source in range(len(shares))]
    deadline_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            heapq.heappush(
                deadline_heap,
                (
                    -(-(len(source_slots[source]) + 1) * period // shares[source]),
                    source,
                ),
            )
        _, source = heapq.heappop(deadline_heap)
        source_slots[source].append(slot)
        heapq.heappush(
            release_heap, (len(source_slots[source]) * period // shares[source], source)
        )
    return source_slots


def _compute_quotas(
    source_slots: list[list[int]], block_counts: list[int], slots: int | None
) -> list[int]:
    """Return each source's block quota over ``slots`` slots. If None, use enough slots to cover every block."""
    period = sum(map(len, source_slots))
    if slots is None:
        ends = (
            divmod(count - 1, len(assigned))
            for assigned, count in zip(source_slots, block_counts)
        )
        slots = max(
            (
                cycle * period + assigned[i] + 1
                for assigned, (cycle, i) in zip(source_slots, ends)
            ),
            default=0,
        )
    return [
        slots // period * len(assigned) + bisect_left(assigned, slots % period)
        for assigned in source_slots
    ]


def _build_plan_tables(
    spark: SparkSession,
    streams: list[int],
    source_slots: list[list[int]],
    budgets: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Build the plan table (one row per source) and the schedule table (one row per slot in a period)."""

    def create_df(**columns: list[int]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                {name: pa.array(values, pa.int64()) for name, values in columns.items()}
            )
        )

    return create_df(
        stream=streams, share=list(map(len, source_slots)), budget=budgets
    ), create_df(
        stream=[
            stream for stream, assigned in zip(streams, source_slots) for _ in assigned
        ],
        turn=[i for assigned in source_slots for i in range(len(assigned))],
        slot=[slot for assigned in source_slots for slot in assigned],
    )


def _split_into_blocks(df: DataFrame, block_chars: int) -> DataFrame:
    """Explode each text into one row per epoch and block it overlaps, up to its source's character ``budget``."""
    offset, budget, begin, source_size = map(
        F.col, ("offset", "budget", "begin", "group_size")
    )

    def explode_blocks(
        first_char: Column, last_char: Column, block_size: Column | int
    ) -> Column:
        return F.explode(
            F.sequence(
                integer_divide(first_char, block_size),
                integer_divide(last_char, block_size),
            )
        )

    # Explode epochs in batches: a tiny source may need more epochs than a single array should hold.
    first = F.col("first_epoch")
    last = integer_divide(budget - 1 - offset, source_size)
    batch_starts = F.explode(F.sequence(F.lit(0), last, F.lit(_EPOCHS_PER_BATCH)))
    epochs = df.filter(offset < budget).withColumn("first_epoch", batch_starts)
    epochs = epochs.withColumn(
        "epoch",
        F.explode(F.sequence(first, F.least(first + _EPOCHS_PER_BATCH - 1, last))),
    )
    epochs = epochs.withColumn("begin", F.col("epoch") * source_size + offset)
    stop = F.least(begin + F.col("size"), budget)
    block_begin = F.col("block") * block_chars
    return epochs.withColumn(
        "block", explode_blocks(begin, stop - 1, block_chars)
    ).withColumns(
        {
            "slot_offset": F.greatest(begin - block_begin, F.lit(0)),
            "start": F.greatest(block_begin - begin, F.lit(0)),
            "end": F.least(block_begin + block_chars, stop) - begin,
        }
    )


def _assign_slots(chunks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    block = F.col("block")
    share = F.col("share")
    start = F.col("start")
    chunk_text = F.substring(
        "row.text", (start + 1).cast("int"), (F.col("end") - start).cast("int")
    )
    scheduled = chunks.withColumn("turn", block % share).join(
        F.broadcast(schedule), ["stream", "turn"]
    )
    return scheduled.withColumns(
        {
            "row": F.col("row").withField("text", chunk_text),
            "slot": integer_divide(block, share) * period + F.col("slot"),
            "release": integer_divide(block * period, share),
            "deadline": integer_divide((block + 1) * period + share - 1, share),
            "weight": share / period,
        }
    ).select("row.*", *MIX_COLUMNS)
