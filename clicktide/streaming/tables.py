"""Idempotent ``foreachBatch`` sinks: Parquet tables with one ``batch=<id>`` partition per micro-batch.

Each batch is written to a hidden directory, renamed, and finally committed with a marker file. When Spark retries a
batch after a failure, it is skipped if the marker exists and rewritten otherwise, so a partial rename on an object
store cannot lose data. Existing files are never overwritten.

Jobs also store their state in these tables. They read only batches *before* the current one, so a retried batch
starts from the same state and computes the same output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.operators.changelog import apply_changelog
from clicktide.operators.joins import lookup_join, filter_by_keys
from clicktide.session import run_concurrently, session_defaults
from clicktide.sources.files import SharedPath
from clicktide.streaming.extents import Extent, ExtentIndex

ExtentColumns = str | tuple[str, str] | None

_PUBLISHED = "_PUBLISHED"
_EXTENT_CELLS = 64
_BATCHES_PER_SNAPSHOT = 64
# Concurrent writers let a task keep one file open per batch, which avoids sorting its rows by batch.
_STAGING_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class BatchMarkers:
    """Per-batch integer metadata, encoded in the name of an empty marker file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SharedPath(spark, path)

    def put(self, batch_id: int, *values: int) -> None:
        """Record a batch's values."""
        self._folder.touch(f"{batch_id}/{'_'.join(map(str, values))}")

    def before(self, batch_id: int) -> tuple[int, ...]:
        """Return the latest values before ``batch_id``, listing all batches only if the previous one has no marker."""
        names = self._folder.names(str(batch_id - 1))
        if not names and (
            earlier_ids := [b for b in map(int, self._folder.names()) if b < batch_id]
        ):
            names = self._folder.names(str(max(earlier_ids)))
        return tuple(map(int, names[0].split("_"))) if names else ()


class BatchTable:
    """An append-only table.

    ``extent`` names an integer time column, or the start and end columns of a time range. When it is set, the table
    indexes each batch's min/max ranges so that :meth:`near` can prune partitions instead of scanning the full history.
    ``partition_by`` further partitions each batch by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        extent: ExtentColumns = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.on_publish: Callable[[BatchTable, int], None] | None = None
        self._fields = StructType.fromDDL(schema).fields
        self._extent = (extent, extent) if isinstance(extent, str) else extent
        self._format = file_format
        self._partition_by = partition_by
        self._folder = SharedPath(spark, path)
        self._index = ExtentIndex(spark, f"{path}/_extents")
        self._latest_extents: dict[int, list[Extent]] = {}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit ``df`` as a batch, unless that batch is already committed."""
        if self.has_batch(batch_id):
            return
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            )
        )
        observation = Observation()
        batch_dir = f"batch={batch_id}"
        attempt_id = uuid.uuid4().hex
        if self._extent:
            df = df.observe(observation, *self._extent_bounds())
        df.write.save(
            f"{self.path}/_writing-{attempt_id}",
            self._format,
            partitionBy=self._partition_by,
        )
        if self._folder.holds(batch_dir):
            self._folder.rename(batch_dir, f"_unfinished-{attempt_id}")
        self._folder.rename(f"_writing-{attempt_id}", batch_dir)
        if self._extent and observation.get["low"] is not None:
            self._index_batch(batch_id, Extent(**observation.get))
        self._folder.touch(f"{batch_dir}/{_PUBLISHED}")
        if self.on_publish:
            self.on_publish(self, batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self._folder.holds(f"batch={batch_id}/{_PUBLISHED}")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in order. Only the latest batch directory can be uncommitted."""
        ids = sorted(
            int(name.removeprefix("batch="))
            for name in self._folder.names()
            if name.startswith("batch=")
        )
        return ids if not ids or self.has_batch(ids[-1]) else ids[:-1]

    def entries(self) -> DataFrame:
        """Return all rows as written, including the ``batch`` column."""
        return self._scan(self.batch_ids())

    def batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch."""
        return self._scan([batch_id]).drop("batch")

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        batch_ids = self.batch_ids()
        return self._content(self._scan(batch_ids), len(batch_ids))

    def extents_of(self, batch_id: int) -> list[Extent]:
        """Return a small set of disjoint extents covering a committed batch."""
        return self._latest_extents.get(batch_id) or self.touched_by(
            self.batch(batch_id)
        )

    def touched_by(self, df: DataFrame, bounds: Extent | None = None) -> list[Extent]:
        """Return a small set of disjoint extents covering ``df``. Pass its overall min/max as ``bounds`` if known.

        One outlier timestamp would stretch a single extent over the whole history, so the range is split into a fixed
        number of buckets and the min/max is computed per bucket.
        """
        bounds = bounds or Extent(*df.agg(*self._extent_bounds()).first())
        if bounds.low is None:
            return []
        bucket_width = (bounds.high - bounds.low) // _EXTENT_CELLS + 1
        bucket_bounds = df.groupBy(F.expr(f"{self._extent[0]} DIV {bucket_width}")).agg(
            *self._extent_bounds()
        )
        extents: list[Extent] = []
        for low, high in sorted(bucket_bounds.select("low", "high").collect()):
            if extents and low <= extents[-1].high + bucket_width:
                low = extents[-1].low
                high = max(extents.pop().high, high)
            extents.append(Extent(low, high))
        return extents

    def overlapping(
        self,
        extents: Sequence[Extent],
        before: int,
        keys: DataFrame | None = None,
        reach: int = 0,
    ) -> DataFrame:
        """Read rows prior to batch ``before`` that are within ``reach`` of an extent and match ``keys``, if given."""
        search_extents = [extent.widened(reach) for extent in extents]
        batch_ids = sorted(
            batch_id
            for batch_id in self._index.batches(search_extents)
            if batch_id < before
        )
        df = self._scan(batch_ids)
        if batch_ids:
            start, end = self._extent
            df = df.filter(
                " OR ".join(
                    f"{start} <= {high} AND {end} >= {low}"
                    for low, high in search_extents
                )
            )
            if keys is not None:
                df = filter_by_keys(df, keys)
        return self._content(df, len(batch_ids))

    def near(
        self, df: DataFrame, before: int, keys: Sequence[str] = (), reach: int = 0
    ) -> DataFrame:
        """Read rows prior to batch ``before`` that match ``df`` on ``keys`` and are within ``reach`` of its extents."""
        extents = self.touched_by(df) if self.has_rows_before(before) else []
        return self.overlapping(
            extents, before, df.select(*keys) if keys else None, reach
        )

    def has_rows_before(self, batch_id: int) -> bool:
        """Return whether any earlier batch has rows. Only valid for tables with an extent."""
        return self._index.has_batch_before(batch_id)

    def append_unseen(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Append ``df``, deduplicated on ``keys`` within and across batches. The keys must include the extent."""
        existing = self.near(df, batch_id, keys)
        self.append(
            lookup_join(df.dropDuplicates(list(keys)), existing, keys, "left_anti"),
            batch_id,
        )

    def _index_batch(self, batch_id: int, bounds: Extent) -> None:
        # Indexing the first batch by its overall bounds saves a Spark job and adds at most one partition to a lookup.
        if self.has_rows_before(batch_id):
            self._latest_extents = {
                batch_id: self.touched_by(self.batch(batch_id), bounds)
            }
        self._index.put(batch_id, self._latest_extents.get(batch_id, [bounds]))

    def _content(self, entries: DataFrame, num_batches: int) -> DataFrame:
        """Merge the raw entries of ``num_batches`` batches into the table's logical contents."""
        return entries.drop("batch")

    def _extent_bounds(self) -> tuple[Column, Column]:
        start, end = self._extent
        return F.expr(f"min({start}) AS low"), F.expr(f"max({end}) AS high")

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            null_exprs = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            )
            return self.spark.sql(f"SELECT {null_exprs}, 0L AS batch LIMIT 0")
        batch_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return self.spark.read.load(
            batch_paths,
            self._format,
            f"{self.schema}, batch bigint",
            basePath=self.path,
        )


class StateTable(BatchTable):
    """Versioned state. Each batch writes a full snapshot for the next one, so omitted rows are evicted.

    An instance deletes the versions it wrote once they are superseded. It never deletes another run's files, so the
    last version of each earlier run stays on disk, unused, until the owner deletes the paths from :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._written_here: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """Read the latest state committed before ``batch_id``."""
        candidate_ids = (
            [batch_id - 1] if self.has_batch(batch_id - 1) else self.batch_ids()
        )
        return self._scan([b for b in candidate_ids if b < batch_id][-1:]).drop("batch")

    def read(self) -> DataFrame:
        """Read the latest state."""
        return self._scan(self.batch_ids()[-1:]).drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit the state after a batch. The previous version is retained because a retry of the batch reads it."""
        if not self.has_batch(batch_id):
            super().append(df, batch_id)
            self._written_here.append(batch_id)
            self.release(keep=2)

    def release(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions written by this instance."""
        while len(self._written_here) > keep:
            self._folder.remove(f"batch={self._written_here.pop(0)}")

    def close(self, batch_id: int) -> None:
        """Commit an empty final version and delete the versions this instance appended."""
        self._folder.touch(f"batch={batch_id}/{_PUBLISHED}")
        self.release(keep=0)

    def superseded(self, keep: int = 2) -> list[str]:
        """Return the paths of all but the latest ``keep`` versions."""
        batch_ids = self.batch_ids()
        return [
            f"{self.path}/batch={batch_id}"
            for batch_id in batch_ids[: max(len(batch_ids) - keep, 0)]
        ]


class UpsertTable(BatchTable):
    """A merge-on-read table that upserts rows by ``keys``. Keys must be unique within a batch.

    The contents are periodically compacted into ``snapshots``, so a read merges a bounded number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        extent: ExtentColumns = None,
    ) -> None:
        super().__init__(spark, path, schema, extent)
        self.keys = list(keys)
        self.snapshots = StateTable(spark, f"{path}/_snapshots", schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as a batch, first taking a snapshot of the earlier batches if one is due."""
        if batch_id > 0 and batch_id % _BATCHES_PER_SNAPSHOT == 0:
            self.snapshots.append(self.before(batch_id), batch_id - 1)
        super().append(df, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self.before(max(self.batch_ids(), default=0) + 1)

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the start of ``batch_id``, optionally filtered to rows matching ``keys``."""
        snapshot_ids = [b for b in self.snapshots.batch_ids() if b < batch_id][-1:]
        is_recent = (
            snapshot_ids and batch_id - snapshot_ids[0] <= 2 * _BATCHES_PER_SNAPSHOT
        )
        committed_ids = (
            filter(self.has_batch, range(snapshot_ids[0], batch_id))
            if is_recent
            else self.batch_ids()
        )
        delta_ids = [
            b for b in committed_ids if max(snapshot_ids, default=b - 1) < b < batch_id
        ]
        df = (
            self._scan(delta_ids).unionByName(self.snapshots._scan(snapshot_ids))
            if snapshot_ids
            else self._scan(delta_ids)
        )
        num_batches = len(snapshot_ids) + len(delta_ids)
        return self._content(
            filter_by_keys(df, keys) if num_batches and keys is not None else df,
            num_batches,
        )

    def add_counts(self, increments: DataFrame, batch_id: int) -> None:
        """Add ``increments`` to each key's stored ``cnt`` and upsert the new totals."""
        stored = self.near(increments, batch_id).withColumnRenamed("cnt", "stored")
        totals = lookup_join(increments, stored, self.keys, "left").withColumn(
            "cnt", F.expr("cnt + zeroifnull(stored)")
        )
        self.append(totals, batch_id)

    def _content(self, entries: DataFrame, num_batches: int) -> DataFrame:
        columns = [field.name for field in self._fields]
        if num_batches > 1:
            latest_values = [
                F.max_by(name, "batch").alias(name)
                for name in columns
                if name not in self.keys
            ]
            entries = entries.groupBy(*self.keys).agg(*latest_values)
        return entries.select(*columns)


class ChangelogTable(BatchTable):
    """A changelog of inserts and retractions. Consumers apply them batch by batch, retractions first."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, extent: ExtentColumns = None
    ) -> None:
        super().__init__(spark, path, f"is_add boolean, {schema}", extent)

    def _content(self, entries: DataFrame, num_batches: int) -> DataFrame:
        changes = entries.drop("batch")
        return (
            apply_changelog(changes)
            if num_batches > 1
            else changes.filter("is_add").drop("is_add")
        )


@dataclass(frozen=True)
class StagedRows:
    """A handle to several batches staged in ``folder``, a hidden directory under their table."""

    folder: str


class StagedTable(BatchTable):
    """An append-only table whose batches can be staged in one write and then committed one at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path, schema, file_format=file_format)

    @contextmanager
    def stage(self, df: DataFrame) -> Iterator[StagedRows]:
        """Stage ``df``, partitioned by its ``batch`` column. Batches not appended within the block are discarded."""
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        typed_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in self._fields), "batch"
        )
        try:
            with session_defaults(self.spark, _STAGING_DEFAULTS):
                typed_df.write.save(
                    f"{self.path}/{staging_dir}", self._format, partitionBy="batch"
                )
            yield StagedRows(staging_dir)
        finally:
            self._folder.remove(staging_dir)

    def append(self, data: DataFrame | StagedRows, batch_id: int) -> None:
        """Commit ``data`` as a batch, unless already committed. For staged rows, move only that batch's partition."""
        batch_dir = f"batch={batch_id}"
        if not isinstance(data, StagedRows):
            super().append(data, batch_id)
        elif not self._folder.holds(staged_dir := f"{data.folder}/{batch_dir}"):
            super().append(self._scan([]), batch_id)
        elif not self.has_batch(batch_id):
            # Readers order files by modification time, so reset it to the commit time.
            SharedPath(self.spark, f"{self.path}/{staged_dir}").date_back(0)
            if self._folder.holds(batch_dir):
                self._folder.rename(batch_dir, f"_unfinished-{uuid.uuid4().hex}")
            self._folder.rename(staged_dir, batch_dir)
            self._folder.touch(f"{batch_dir}/{_PUBLISHED}")
            if self.on_publish:
                self.on_publish(self, batch_id)


def append_all(
    outputs: Mapping[BatchTable, DataFrame | StagedRows], batch_id: int
) -> None:
    """Append a batch to several tables concurrently."""
    spark = next(iter(outputs)).spark
    run_concurrently(
        spark,
        *(partial(table.append, data, batch_id) for table, data in outputs.items()),
    )
