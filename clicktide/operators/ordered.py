"""Skew-aware running aggregates and lags over the ordered rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which stalls a job when a crawler or an account
under attack produces a third of the log. :class:`RowOrder` samples the input for such hot keys and range-partitions
each into slices of consecutive rows. Every slice is a separate window partition. The state a slice needs from
preceding slices (their aggregates, or their last few rows) is computed with map-side aggregation and passed in
separately. The range boundaries only affect load balancing: any choice of boundaries gives the same result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.time import as_column
from clicktide.operators.joins import lookup_join

EVENT_TIME_ORDER = ("epoch_s", "seq")
ARRIVAL_ORDER = ("seq",)

_SAMPLE_FRACTION = 1 / 128
_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
# A table without keys is a single hot key by definition, so it always has at least this boundary.
_BEFORE_ALL_ROWS = (0,)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a key, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows, or null if there are none."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def preceding_min(value: Column | str) -> RunningAggregate:
    """Return the minimum over preceding rows, or null if there are none."""
    return RunningAggregate(as_column(value), F.min, F.least)


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


@dataclass(frozen=True)
class RowOrder:
    """The sort order of rows within each key, with the range boundaries (``cuts``) that split hot keys.

    The ``order`` columns must be non-null integers that uniquely identify a row within its key. Without keys the
    whole table is one sequence. An instance can be reused on any deterministic DataFrame with these columns, that
    is, one that returns the same rows each time it is evaluated.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ) -> RowOrder:
        """Sample ``df`` and compute range boundaries for keys large enough to skew a task. Runs one Spark job."""
        row_order = cls(tuple(keys), tuple(order), descending)
        boundaries = _sample_range_boundaries(
            df.select(row_order._position().alias("position"))
        )
        return replace(
            row_order, cuts=boundaries if keys else (_BEFORE_ALL_ROWS, *boundaries)
        )

    def running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per keyword argument, aggregating all rows of the key before the current row."""
        sliced = self._with_slice(df)
        preceding = self._window().rowsBetween(Window.unboundedPreceding, -1)
        partials = sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding)
                for name, agg in aggs.items()
            }
        )
        if not self.cuts:
            return partials.withColumns(
                {
                    name: agg.combine(F.col(name), F.lit(None))
                    for name, agg in aggs.items()
                }
            )

        # Safe to broadcast: one row per slice of a hot key, so at most 2 * _MAX_SLICES rows.
        carry_over = F.broadcast(self._totals_of_earlier_slices(sliced, aggs))
        combined = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        joined = lookup_join(
            partials, carry_over, [*self.keys, "_slice"], "left"
        ).withColumns(combined)
        return joined.drop("_slice", *(f"_carried_{name}" for name in aggs))

    def previous(
        self, df: DataFrame, value: Column | str, names: Sequence[str]
    ) -> DataFrame:
        """Add lags of ``value`` within each key: lag 1 as ``names[0]``, lag 2 as ``names[1]``, and so on."""
        lags = {
            name: F.lag(value, offset).over(self._window())
            for offset, name in enumerate(names, start=1)
        }
        if not self.cuts:
            return df.withColumns(lags)

        sliced = self._with_slice(df)
        lookback_rows = self._rows_lent_to_later_slices(sliced, len(names))
        padded = sliced.withColumn("_own", F.lit(True)).unionByName(
            lookback_rows.withColumn("_own", F.lit(False))
        )
        return padded.withColumns(lags).filter("_own").drop("_slice", "_own")

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys) if self.keys else F.lit(0).cast("long")

    def _position(self) -> Column:
        """Build a composite sort key: an array of the key hash and the order columns that sorts in row order."""
        values = [F.col(name).cast("long") for name in self.order]
        return F.array(
            self._key_hash(),
            *(map(F.bitwise_not, values) if self.descending else values),
        )

    def _sort_order(self, backwards: bool = False) -> list[Column]:
        direction = F.asc if self.descending == backwards else F.desc
        return [direction(name) for name in self.order]

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, "_slice"] if self.cuts else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self._sort_order())

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign hot-key rows a slice index by binary search over the boundaries. Other keys have one slice.

        Each step computes one bit of the index and embeds only the boundaries it can probe, so each boundary appears
        once in the query plan.
        """
        if not self.cuts:
            return df
        df = df.withColumns(
            {"_position": F.when(self._is_hot(), self._position()), "_slice": F.lit(0)}
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << power
            probes = f"from_json('{json.dumps(self.cuts[stride - 1 :: 2 * stride])}', 'array<array<bigint>>')"
            df = df.withColumn(
                "_slice",
                F.expr(f"2 * _slice + if(get({probes}, _slice) < _position, 1, 0)"),
            )
        return df.drop("_position")

    def _is_hot(self) -> Column:
        return self._key_hash().isin(sorted({boundary[0] for boundary in self.cuts}))

    def _totals_of_earlier_slices(
        self, sliced: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        per_slice = (
            sliced.filter(self._is_hot())
            .groupBy(*self.keys, "_slice")
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        preceding = (
            self._across_slices()
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over_cols = [
            agg.aggregate(F.col(name)).over(preceding).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ]
        return per_slice.select(*self.keys, "_slice", *carry_over_cols)

    def _rows_lent_to_later_slices(self, sliced: DataFrame, max_lag: int) -> DataFrame:
        """Replicate each slice's last ``max_lag`` rows into the later slices that need them to compute lags."""
        reverse_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *self._sort_order(backwards=True)
        )
        tail_rows = sliced.filter(self._is_hot()).withColumn(
            "_rank", F.row_number().over(reverse_window)
        )
        tail_rows = tail_rows.filter(F.col("_rank") <= max_lag).drop("_rank")
        following = (
            self._across_slices().orderBy(*self._sort_order()).rowsBetween(1, max_lag)
        )
        target_slices = F.array_except(
            F.collect_set("_slice").over(following), F.array("_slice")
        )
        return tail_rows.withColumn("_slice", target_slices).withColumn(
            "_slice", F.explode("_slice")
        )

    def _across_slices(self) -> WindowSpec:
        """Return a window over all slices of a hot key, for tables with a fixed number of rows per slice.

        The last partition expression is always true. When there are no keys, it suppresses Spark's
        unpartitioned-window warning for these small tables.
        """
        return Window.partitionBy(*self.keys, F.col("_slice") >= 0)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key, splitting hot keys across tasks."""
    counted = RowOrder.of(df, keys, order).running(
        df, **{name: preceding_sum(F.lit(1))}
    )
    return counted.withColumn(name, F.col(name) + 1)


def _sample_range_boundaries(positions: DataFrame) -> tuple[tuple[int, ...], ...]:
    """Return every 32nd position of each key in a bounded uniform sample: at most ``_MAX_SLICES`` boundaries."""
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = (
        min(num_partitions * _SLICES_PER_TASK, _MAX_SLICES) * _SAMPLES_PER_SLICE
    )
    sample = (
        positions.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(F.pmod(F.xxhash64("position"), num_buckets))
        .agg(F.min_by("position", F.hash("position")).alias("position"))
    )
    rank = F.row_number().over(
        Window.partitionBy(F.col("position")[0]).orderBy("position")
    )
    boundaries = sample.select("position", rank.alias("rank")).filter(
        F.col("rank") % _SAMPLES_PER_SLICE == 0
    )
    return tuple(sorted(tuple(row.position) for row in boundaries.collect()))
