"""Pattern matching over each key's ordered events: consecutive sequences, as-of matches and funnels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_of, all_not_null
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import (
    EVENT_TIME_ORDER,
    RowOrder,
    preceding_max,
    preceding_min,
)


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Column],
    within_s: int,
    order: Sequence[str] = EVENT_TIME_ORDER,
    columns: Sequence[str] = ("seq",),
) -> DataFrame:
    """Find consecutive events of a key that match the step conditions in order.

    The last event must be less than ``within_s`` after the first. Any intervening event prevents a match, and matches
    may overlap. Events with a null key or timestamp are skipped. The result has the keys and one struct column per
    step, named after the step, with the matched event's ``epoch_s`` and ``columns``.
    """
    if not 0 < len(steps) < 63:
        raise ValueError("a sequence has from 1 to 62 steps")
    names = list(steps)
    step_bits = {name: 1 << index for index, name in enumerate(names)}
    step_mask = sum(
        F.when(steps[name], bit).otherwise(0) for name, bit in step_bits.items()
    )
    required_cols = dict.fromkeys([*keys, *order, "epoch_s", *columns])
    flagged = events.filter(all_not_null(*keys, "epoch_s")).select(
        *required_cols, step_mask.alias("_steps_met")
    )

    event = F.struct("epoch_s", *columns, "_steps_met")
    candidates = (
        RowOrder.of(flagged, keys, order)
        .previous(flagged, event, names[-2::-1])
        .withColumn(names[-1], event)
    )
    all_steps_match = all_of(
        F.col(name)["_steps_met"].bitwiseAND(bit) != 0
        for name, bit in step_bits.items()
    )
    within_time_limit = (
        F.col(names[-1])["epoch_s"] - F.col(names[0])["epoch_s"] < within_s
    )
    step_cols = [F.col(name).dropFields("_steps_met").alias(name) for name in names]
    return candidates.filter(all_steps_match & within_time_limit).select(
        *keys, *step_cols
    )


def with_next_match(
    events: DataFrame,
    keys: Sequence[str],
    name: str,
    condition: Column,
    columns: Sequence[str] = (),
    order: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Add a struct ``name`` with the order columns and ``columns`` of the key's next event matching ``condition``.

    This is a forward as-of join that costs one sort, regardless of how many events a key has on either side.
    """
    next_match = preceding_min(F.when(condition, F.struct(*order, *columns)))
    return RowOrder.of(events, keys, order, descending=True).running(
        events, **{name: next_match}
    )


def with_last_match(
    events: DataFrame,
    keys: Sequence[str],
    name: str,
    condition: Column,
    columns: Sequence[str] = (),
    order: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Like :func:`with_next_match`, but add the key's latest preceding match (a backward as-of join)."""
    last_match = preceding_max(F.when(condition, F.struct(*order, *columns)))
    return RowOrder.of(events, keys, order).running(events, **{name: last_match})


def advance_funnel(
    funnel_state: DataFrame, events: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Advance a funnel: move each key's ``reached_at`` to the position of its first event at or after it.

    ``funnel_state`` has one row per key, and its other columns are preserved. Keys without such an event are dropped.
    """
    candidates = lookup_join(
        events.select(*keys, position.alias("_position")), funnel_state, keys
    )
    group_cols = [name for name in funnel_state.columns if name != "reached_at"]
    return (
        candidates.filter("_position >= reached_at")
        .groupBy(*group_cols)
        .agg(F.min("_position").alias("reached_at"))
    )
