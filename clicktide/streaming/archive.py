"""Archive of historical and streamed behavior events, partitioned by day."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import LAST_SECOND, local_day
from clicktide.operators.joins import lookup_join, union_all
from clicktide.sources.feeds import TableFeed
from clicktide.sources.files import SharedPath
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable

_PARTITION_COLUMN = "event_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition directory name to the (table, path) pairs that contain its rows.
Layout = dict[str, list[tuple[BatchTable, str]]]


@dataclass
class BehaviorArchiveJob(MicroBatchJob):
    """Backfill events from ``archive``, then append deduplicated feed messages, partitioned by UTC day.

    New rows go to ``incoming``. Every ``merge_every`` micro-batches, and when the job finishes, partitions with new
    files are compacted into ``merged`` as files of about ``target_file_bytes``. ``merges`` records row and file counts
    before and after. Compaction takes effect atomically on commit and deletes nothing, so concurrent readers are safe;
    :meth:`superseded_folders` lists the replaced directories. Events with a missing or out-of-range timestamp go to
    the null partition.
    """

    archive: str | None = field(default=None, compare=False)
    target_file_bytes: int = field(default=128 << 20, compare=False)
    merge_every: int = field(default=100, compare=False)

    log = BEHAVIOR
    formats = ("lines", "text")
    rereads_events = True

    def declare_tables(self) -> None:
        schema = f"source string, {self.log.schema}, {_PARTITION_COLUMN} date"
        self.incoming = BatchTable(
            self.spark, self.path("incoming"), schema, partition_by=_PARTITION_COLUMN
        )
        self.merged = BatchTable(
            self.spark, self.path("merged"), schema, partition_by=_PARTITION_COLUMN
        )
        stats_schema = "rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"
        self.merges = BatchTable(
            self.spark, self.path("merges"), f"{_PARTITION_COLUMN} date, {stats_schema}"
        )
        self.landed = BatchTable(
            self.spark, self.path("_state/landed"), "seq bigint", extent="seq"
        )

    def backfill(self, batch_id: int) -> None:
        if self.archive and not self.incoming.has_batch(batch_id):
            if self.incoming.batch_ids():
                raise RuntimeError(
                    "An archive can only be loaded before the first micro-batch."
                )
            self._add(
                TableFeed(self.archive, self.log.schema).read(self.spark),
                self.log.table,
                batch_id,
            )

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.landed.append_unseen(events.select("seq"), batch_id, ["seq"])
        new_events = events.dropDuplicates(["seq"]).join(
            self.landed.batch(batch_id), "seq", "left_semi"
        )
        self._add(new_events, self.log.lines_table, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merge()

    def flush(self, batch_id: int) -> None:
        self.merge()

    def merge(self) -> None:
        """Compact each partition that has new files and record its statistics. Idempotent."""
        for last_batch_id in self.incoming.batch_ids()[-1:]:
            if self.merges.has_batch(last_batch_id):
                return
            layout = self._layout(merged_before=last_batch_id)
            df = self._read(
                {
                    day: locations
                    for day, locations in layout.items()
                    if locations[-1][0] is self.incoming
                }
            )
            self.merged.append(self._dealt_into_files(df), last_batch_id)
            stats = lookup_join(
                _get_partition_stats(df, "before"),
                _get_partition_stats(self.merged.batch(last_batch_id), "after"),
                [_PARTITION_COLUMN],
                "left",
            )
            self.merges.append(stats, last_batch_id)

    def day(self, day: date | None) -> DataFrame:
        """Read one day's partition, or the null partition for ``None``, without scanning other partitions."""
        partition = f"{_PARTITION_COLUMN}={day or _NULL_PARTITION}"
        return self._read({partition: self._layout().get(partition, [])})

    def result(self) -> DataFrame:
        return self._read(self._layout())

    def superseded_folders(self) -> list[str]:
        # The latest compaction's inputs are needed to compute its statistics, so they stay live until those commit.
        live_layouts = [
            self._layout(),
            self._layout(merged_before=max(self.merges.batch_ids(), default=-2) + 1),
        ]
        live_paths = {
            path
            for layout in live_layouts
            for locations in layout.values()
            for _, path in locations
        }
        table_partitions = (
            self._day_folders(table, table.batch_ids())
            for table in (self.incoming, self.merged)
        )
        return [
            path
            for partitions in table_partitions
            for _, path in partitions
            if path not in live_paths
        ]

    def _add(self, events: DataFrame, source: str, batch_id: int) -> None:
        day = F.when(
            F.col("epoch_s").between(0, LAST_SECOND), local_day("epoch_s", "UTC")
        )
        self.incoming.append(
            events.withColumns({"source": F.lit(source), _PARTITION_COLUMN: day}),
            batch_id,
        )

    def _layout(self, merged_before: float = math.inf) -> Layout:
        """Map each partition to its latest compacted directory, followed by those added since the last compaction."""
        merged_ids = [
            batch_id for batch_id in self.merged.batch_ids() if batch_id < merged_before
        ]
        unmerged_ids = [
            batch_id
            for batch_id in self.incoming.batch_ids()
            if not merged_ids or batch_id > merged_ids[-1]
        ]
        layout = defaultdict(
            list,
            {
                day: [(self.merged, path)]
                for day, path in self._day_folders(self.merged, merged_ids)
            },
        )
        for day, path in self._day_folders(self.incoming, unmerged_ids):
            layout[day].append((self.incoming, path))
        return layout

    def _day_folders(
        self, table: BatchTable, batch_ids: list[int]
    ) -> list[tuple[str, str]]:
        batch_paths = (f"{table.path}/batch={batch_id}" for batch_id in batch_ids)
        entries = (
            (name, f"{batch_path}/{name}")
            for batch_path in batch_paths
            for name in SharedPath(self.spark, batch_path).names()
        )
        return [
            (name, path) for name, path in entries if name.startswith(_PARTITION_COLUMN)
        ]

    def _read(self, layout: Layout) -> DataFrame:
        dfs = [self.incoming.overlapping([], before=0)]
        for table in (self.merged, self.incoming):
            if paths := [
                path
                for locations in layout.values()
                for source, path in locations
                if source is table
            ]:
                reader = self.spark.read.schema(f"{table.schema}, batch bigint").option(
                    "basePath", table.path
                )
                dfs.append(reader.parquet(*paths).drop("batch"))
        return union_all(dfs)

    def _dealt_into_files(self, df: DataFrame) -> DataFrame:
        """Repartition each day into one task per output file. Collects at most 115,742 days, including null."""
        file_counts = (
            _get_partition_stats(df, "now")
            .select(
                _PARTITION_COLUMN, F.ceil(F.col("bytes_now") / self.target_file_bytes)
            )
            .collect()
        )
        if not file_counts:
            return df
        *task_offsets, n_tasks = accumulate(
            (n_files for _, n_files in file_counts), initial=0
        )
        assignments = [
            (day, n_files, offset)
            for (day, n_files), offset in zip(file_counts, task_offsets, strict=True)
        ]
        task_lookup = F.broadcast(
            self.spark.createDataFrame(
                assignments, f"{_PARTITION_COLUMN} date, n_files int, first_task int"
            )
        )
        return lookup_join(df, task_lookup, [_PARTITION_COLUMN]).repartitionById(
            n_tasks, F.expr("first_task + pmod(hash(seq), n_files)")
        )


def _get_partition_stats(df: DataFrame, suffix: str) -> DataFrame:
    """Return row, file and byte counts per day partition. ``df`` must come directly from a file scan."""
    split_cols = [
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("start"),
    ]
    file_metadata = df.select(
        _PARTITION_COLUMN, *split_cols, F.input_file_block_length().alias("bytes")
    )
    return (
        file_metadata.groupBy(*file_metadata.columns)
        .count()
        .groupBy(_PARTITION_COLUMN)
        .agg(
            F.sum("count").alias(f"rows_{suffix}"),
            F.count_distinct("file").alias(f"files_{suffix}"),
            F.sum("bytes").alias(f"bytes_{suffix}"),
        )
    )
