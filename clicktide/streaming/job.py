"""Base classes for streaming jobs: parsing, quarantining of malformed lines, checkpointing and lifecycle management.

There are two kinds of job. An :class:`AggregationJob` is a streaming aggregation in Spark's state store whose updates
are upserted into a table. A :class:`MicroBatchJob` runs DataFrame operators on each micro-batch and keeps its state
in tables. This supports cases the state store cannot handle: arrival-order processing, multiple outputs, corrections
for arbitrarily late events, and spreading a hot key over many tasks.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import Field, dataclass, field, fields
from typing import ClassVar, Self, TypeVar
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.session import cached, run_concurrently, session_defaults
from clicktide.sources.feeds import (
    Feed,
    assign_line_seq,
    assign_record_seq,
    compute_split_offsets,
    with_scan_order,
)
from clicktide.sources.files import SharedPath
from clicktide.sources.lines import (
    filter_reject_candidates,
    parse_lines,
    get_rejected_lines,
    get_valid_events,
)
from clicktide.sources.logs import EventLog
from clicktide.sources.sinks import print_rows
from clicktide.streaming.options import validate_options
from clicktide.streaming.tables import BatchTable, StateTable, BatchMarkers, UpsertTable
from clicktide.streaming.watermarks import watermark_bounded

# Sentinel batch IDs for work before the first micro-batch and after the last.
BACKFILL_BATCH = -1
FINAL_BATCH = 1 << 62

Table = TypeVar("Table", bound=BatchTable)

_CHECKPOINT_DIR = "_checkpoints"
_FINISHED = "_FINISHED"
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """Base class for jobs that read raw lines or typed events from ``feed`` and write tables under ``output``.

    Checkpoints and state are also stored under ``output``, so a new instance with the same arguments resumes where the
    last one stopped, without data loss or duplicates. Malformed lines go to the ``rejected`` table. With ``console``,
    output rows are also printed as they are published, prefixed with the table name. ``preview`` limits the number of
    rows printed per batch.
    """

    spark: SparkSession
    feed: Feed
    output: str
    console: bool = field(default=False, kw_only=True)
    preview: int | None = field(default=None, kw_only=True)

    log: ClassVar[EventLog]
    # Supported input formats: text files, tables or topics of raw lines, and tables of typed events.
    formats: ClassVar[tuple[str, ...]] = ("text", "lines", "events")

    def __post_init__(self) -> None:
        validate_options(
            self.spark,
            {option.name: getattr(self, option.name) for option in self.options()},
        )
        self.rejected = BatchTable(
            self.spark, self.path("rejected"), "seq bigint, line string, reason string"
        )
        self._lines_read = BatchMarkers(self.spark, self.path("_state/lines_read"))
        self.declare_tables()
        for table in self.outputs_by_label().values() if self.console else ():
            table.on_publish = self._print_batch

    @classmethod
    def options(cls) -> list[Field]:
        """Return the job-specific dataclass fields.

        Fields with ``compare=False`` may change between runs. The rest affect the stored state and must stay fixed.
        """
        base_field_names = {option.name for option in fields(StreamJob)}
        return [
            option
            for option in fields(cls)
            if option.init and option.name not in base_field_names
        ]

    @abstractmethod
    def declare_tables(self) -> None:
        """Set the job's output and state tables as attributes."""

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def backfill(self, batch_id: int) -> None:
        """Load historical data that precedes the feed. Called on every start; a no-op by default."""

    def flush(self, batch_id: int) -> None:
        """Publish pending results that are waiting for event time to advance. A no-op by default."""

    def start(self, every_s: int | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval of ``every_s`` seconds, or with ``availableNow`` if omitted."""
        self._check_can_resume()
        self.backfill(BACKFILL_BATCH)
        trigger = (
            {"availableNow": True}
            if every_s is None
            else {"processingTime": f"{every_s} seconds"}
        )
        with session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path(f"{_CHECKPOINT_DIR}/{name}")
                )
                for name, writer in self.writers().items()
            ]

    def run(self, every_s: int | None = None) -> Self:
        """Call :meth:`start` and block until all queries terminate. If one fails, the others are stopped."""
        queries = self.start(every_s)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        if every_s is None:
            # Spark has committed the last batch, so earlier state versions are no longer needed for retries.
            for table in self._tables(StateTable):
                table.release(keep=1)
        return self

    def finish(self) -> Self:
        """Process the remaining input and mark the job as finished, closing all open windows and patterns."""
        if not self.is_finished():
            self.run()
            SharedPath(self.spark, self.output).touch(_FINISHED)
        self.flush(FINAL_BATCH)
        for table in self._tables(StateTable):
            table.close(FINAL_BATCH)
        return self

    def outputs_by_label(self) -> dict[str, BatchTable]:
        """Return the output tables keyed by directory name, excluding internal state tables."""
        tables = (
            table
            for table in self._tables(BatchTable)
            if not table.path.startswith(self.path("_state"))
        )
        return {_get_table_name(table): table for table in tables}

    def superseded_folders(self) -> list[str]:
        """List obsolete directories left by earlier runs. Each run only cleans up the directories it wrote."""
        versions_to_keep = 1 if self.is_finished() else 2
        state_folders = [
            folder
            for table in self._tables(StateTable)
            for folder in table.superseded(versions_to_keep)
        ]
        return state_folders + [
            folder
            for table in self._tables(UpsertTable)
            for folder in table.snapshots.superseded()
        ]

    def is_finished(self) -> bool:
        """Return whether the job has been marked as finished."""
        return SharedPath(self.spark, self.output).holds(_FINISHED)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's output directory."""
        return f"{self.output.rstrip('/')}/{name}"

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines using the job's log layout."""
        return parse_lines(lines, self.log.layout)

    def set_aside(self, lines: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch's malformed lines in ``rejected``. The input must have a ``seq`` column."""
        self.rejected.append(
            get_rejected_lines(
                self.parse(filter_reject_candidates(lines, self.log.layout))
            ),
            batch_id,
        )

    @contextmanager
    def numbered(self, lines: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the lines with a ``seq`` column. For files and topics, numbering continues from the previous batch."""
        if "seq" in lines.columns:
            yield lines
            return
        (first_seq,) = self._lines_read.before(batch_id) or (0,)
        if "record_id" in lines.columns:
            with cached(lines) as records:
                self._lines_read.put(batch_id, first_seq + records.count())
                yield assign_record_seq(records, first_seq)
            return
        scanned_lines = with_scan_order(lines)
        with cached(compute_split_offsets(scanned_lines, first_seq)) as offsets:
            self._lines_read.put(
                batch_id,
                first_seq + offsets.agg(F.zeroifnull(F.sum("lines"))).first()[0],
            )
            yield assign_line_seq(scanned_lines, offsets)

    def typed_stream(self) -> tuple[DataFrame, dict[str, DataStreamWriter]]:
        """Return the typed event stream and, for a feed of raw lines, the writer that quarantines malformed ones."""
        source = self.feed.stream(self.spark)
        if "line" not in source.columns:
            return source, {}

        def write_rejected_lines(lines: DataFrame, batch_id: int) -> None:
            with self.numbered(lines, batch_id) as numbered_lines:
                self.set_aside(numbered_lines, batch_id)

        return get_valid_events(self.parse(source)), {
            "rejected": source.writeStream.foreachBatch(write_rejected_lines)
        }

    def _tables(self, table_type: type[Table]) -> list[Table]:
        return [table for table in vars(self).values() if isinstance(table, table_type)]

    def _print_batch(self, table: BatchTable, batch_id: int) -> None:
        print_rows(table.batch(batch_id), f"{_get_table_name(table)}> ", self.preview)

    def _check_can_resume(self) -> None:
        if self.is_finished():
            raise RuntimeError(
                f"The job in {self.output} was finished and cannot take more input."
            )
        fixed_options = {
            option.name: _format_option_for_filename(getattr(self, option.name))
            for option in self.options()
            if option.compare
        }
        signature = urlencode({"job": type(self).__name__, **fixed_options})
        metadata_dir = SharedPath(self.spark, self.path("_job"))
        if conflicts := set(metadata_dir.names()) - {signature}:
            raise RuntimeError(
                f"{self.output} holds the state of {conflicts.pop()}, which {signature} cannot continue."
            )
        # Without a checkpoint, Spark restarts batch IDs at 0, so new batches would be skipped as already published.
        if not SharedPath(self.spark, self.output).holds(_CHECKPOINT_DIR):
            for table in self._tables(BatchTable):
                if set(table.batch_ids()) - {BACKFILL_BATCH}:
                    raise RuntimeError(
                        f"{table.path} has batches, but {self.output} has no checkpoint for them."
                    )
        metadata_dir.touch(signature)


@dataclass
class MicroBatchJob(StreamJob):
    """Base class for jobs that process each micro-batch as a static DataFrame using ``foreachBatch``."""

    # Set to True to cache the parsed events when process() reads them multiple times.
    rereads_events: ClassVar[bool] = False

    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply row-level filters and projections. For a typed feed, these are pushed down to the scan."""
        return events

    @abstractmethod
    def process(self, events: DataFrame, batch_id: int) -> None:
        """Update the state and outputs with one micro-batch of prepared events. Must be idempotent."""

    def writers(self) -> dict[str, DataStreamWriter]:
        source = self.feed.stream(self.spark)
        if "line" in source.columns:
            return {"main": source.writeStream.foreachBatch(self._process_lines)}
        return {"main": self.prepare(source).writeStream.foreachBatch(self.process)}

    def _process_lines(self, batch: DataFrame, batch_id: int) -> None:
        with self.numbered(batch, batch_id) as lines:
            events = self.prepare(get_valid_events(self.parse(lines)))
            steps = (
                lambda: self.set_aside(lines, batch_id),
                lambda: self.process(events, batch_id),
            )
            with cached(events) if self.rereads_events else nullcontext():
                run_concurrently(self.spark, *steps)


@dataclass
class AggregationJob(StreamJob):
    """Base class for streaming aggregations that write updated rows to ``table`` after each micro-batch.

    Late events are never dropped, so the state store retains one row per result row.
    """

    table: BatchTable = field(init=False, repr=False)

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate the stream of timestamped events, whose event-time column is ``ts``."""

    def writers(self) -> dict[str, DataStreamWriter]:
        events, writers = self.typed_stream()
        updates = self.aggregate(watermark_bounded(events, None))
        return {
            "main": updates.writeStream.outputMode("update").foreachBatch(
                self._consume
            ),
            **writers,
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _consume(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The state store commits during evaluation, so evaluate a retried batch even if it is already published.
            updates.write.format("noop").mode("append").save()
        else:
            self.table.append(updates, batch_id)


def _get_table_name(table: BatchTable) -> str:
    return table.path.rstrip("/").rpartition("/")[2]


def _format_option_for_filename(value: object) -> str:
    """Format an option value for a file name, hashing long values such as SQL statements or log layouts."""
    text = str(value)
    return text if len(text) <= 32 else hashlib.sha256(text.encode()).hexdigest()[:32]
