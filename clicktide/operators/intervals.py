"""Per-key sessionization, either by inactivity gap or into fixed-length episodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import floor_div
from clicktide.operators.joins import lookup_join

_EPISODE_BLOCK_S = 1_024
_SCAN_CHUNK_SIZE = 128


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, and aggregate them with ``agg_exprs``.

    A key's intervals are sorted in a single task, so pass intervals that are pre-aggregated per period. Their count
    then depends only on the time range, not on event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_group_start = F.when(
        F.coalesce(F.col(start_col) - prev_max_end > gap, F.lit(True)), F.col(start_col)
    )
    merged_start = F.max("_opened_at").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grouped = intervals.withColumn("_opened_at", new_group_start).withColumn(
        start_col, merged_start
    )
    return grouped.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), *agg_exprs
    )


def with_episode_start(
    df: DataFrame, keys: Sequence[str], length_s: int, block_s: int = _EPISODE_BLOCK_S
) -> DataFrame:
    """Add ``episode_start_s`` to a DataFrame with at most one row per key and ``epoch_s``.

    A key's first row starts an episode that includes all rows up to ``length_s`` later; the first row after that starts
    the next. Each episode therefore depends on all previous ones. To parallelize this, each block of ``block_s``
    seconds precomputes a transition table from every candidate first episode start to the resulting last episode start.
    A prefix scan over these small tables gives the episode carried into each block, and the blocks are then labeled
    independently.
    """

    def update_start(start: Column, epoch_s: Column) -> Column:
        return F.when(epoch_s <= start + length_s, start).otherwise(epoch_s)

    def build_transition(start: Column) -> Column:
        return F.struct(
            start.alias("opening"),
            F.aggregate("_ticks.epoch_s", start, update_start).alias("last_start"),
        )

    def apply_transition(start: Column, block: Column) -> Column:
        candidates = F.filter(
            block["endings"],
            lambda x: F.isnull(start) | (x["opening"] > start + length_s),
        )
        return F.coalesce(F.get(candidates, 0)["last_start"], start)

    value_cols = [name for name in df.columns if name not in (*keys, "epoch_s")]
    blocks = df.groupBy(*keys, floor_div("epoch_s", block_s).alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct("epoch_s", *value_cols))).alias("_ticks")
    )

    # A carried-over episode covers at most length_s rows of a block, so one of the first length_s + 1 starts the next.
    transitions = F.transform(
        F.slice("_ticks.epoch_s", 1, length_s + 1), build_transition
    )
    transitions_by_key = blocks.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("_block", transitions.alias("endings")))
        ).alias("_chain")
    )
    initial_states = _scan(F.col("_chain"), F.lit(None).cast("long"), apply_transition)
    block_states = transitions_by_key.select(
        *keys,
        F.inline(
            F.arrays_zip(
                F.col("_chain._block").alias("_block"),
                initial_states.alias("_inherited"),
            )
        ),
    )

    episode_starts = F.slice(
        _scan(F.col("_ticks.epoch_s"), F.col("_inherited"), update_start), 2, block_s
    )
    labeled = lookup_join(blocks, block_states, [*keys, "_block"]).select(
        *keys,
        F.inline(
            F.arrays_zip(
                F.col("_ticks").alias("_tick"), episode_starts.alias("episode_start_s")
            )
        ),
    )
    return labeled.select(*keys, "_tick.*", "episode_start_s")


def _scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of an array: every accumulator state of a fold, starting with ``initial``.

    Appending to an array copies it, so the input is split into small chunks. The initial state of each chunk is
    computed first, and the chunks are then scanned independently.
    """
    chunk_indices = F.sequence(
        F.lit(0), F.floor(F.size(values) / _SCAN_CHUNK_SIZE).cast("int")
    )
    chunks = F.transform(
        chunk_indices,
        lambda index: F.slice(values, index * _SCAN_CHUNK_SIZE + 1, _SCAN_CHUNK_SIZE),
    )
    initial_states = _scan_small_array(
        chunks, initial, lambda acc, chunk: F.aggregate(chunk, acc, merge)
    )
    scanned = F.zip_with(
        chunks,
        initial_states,
        lambda chunk, acc: F.slice(
            _scan_small_array(chunk, acc, merge), 1, _SCAN_CHUNK_SIZE
        ),
    )
    return F.flatten(F.array_compact(scanned))


def _scan_small_array(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.concat(acc, F.array(merge(F.element_at(acc, -1), x))),
    )
