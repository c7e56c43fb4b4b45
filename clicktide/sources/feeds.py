"""Streaming job sources: Parquet tables, directories of text files and Kafka topics.

A feed with a ``line`` column provides raw text for the job to parse. All other feeds provide typed events.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clicktide.operators.ordered import RowOrder, preceding_sum
from clicktide.session import materialize
from clicktide.sources.files import SharedPath

LINES_SCHEMA = "seq bigint, line string"

MAX_TOPIC_PARTITIONS = 1 << 16

# Columns that identify a text file split. Sorting by them defines the arrival order of splits.
_SPLIT_COLUMNS = ("file_modification_time", "file_path", "file_block_start")


class Feed(Protocol):
    """A source that can be read as a stream."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the feed as a streaming DataFrame."""


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a Parquet file or an append-only directory of Parquet files."""

    path: str
    schema: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the table's files as they arrive."""
        path = self.path
        if SharedPath(spark, path).is_file():
            # The file stream source requires a directory or glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            _build_stream_reader(spark, self.files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )


@dataclass(frozen=True)
class TextFeed:
    """A feed backed by an append-only directory of text files, ordered by modification time and then by path."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory's current contents as ``seq`` (starting at 0) and ``line`` columns."""
        # File splits can differ between scans, so materialize one scan before assigning sequence numbers.
        lines = self._lines(spark.read.text(self.path, recursiveFileLookup=True))
        scanned_df = materialize(with_scan_order(lines), "lines")
        return assign_line_seq(scanned_df, compute_split_offsets(scanned_df))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines with file split metadata. ``seq`` is added later, per batch, by :func:`assign_line_seq`."""
        return self._lines(
            _build_stream_reader(spark, self.files_per_batch).text(
                self.path, recursiveFileLookup=True
            )
        )

    @staticmethod
    def _lines(text_df: DataFrame) -> DataFrame:
        return text_df.select(
            F.col("value").alias("line"),
            *(f"_metadata.{name}" for name in _SPLIT_COLUMNS),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and sink for unkeyed text messages. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options for consuming the topic, from the earliest offsets by default."""
        required_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        }
        return {"startingOffsets": "earliest", **self.options, **required_options}

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for producing to the topic."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, decoded by :func:`decode_records`."""
        return decode_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``message`` column. Delivery is at-least-once: a retried task resends its messages."""
        messages.selectExpr("message AS value").write.format("kafka").options(
            **self.writer_options()
        ).save()


def decode_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records into ``line``, ``arrival_us`` (the record timestamp) and ``record_id`` columns.

    The ID is unique and stable across redeliveries. It does not order records across partitions, whose offsets are
    not comparable, so ``seq`` is added later, per batch, by :func:`assign_record_seq`.
    """
    return records.select(
        F.col("value").cast("string").alias("line"),
        F.unix_micros("timestamp").alias("arrival_us"),
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "record_id"
        ),
    )


def assign_record_seq(records: DataFrame, start_seq: int = 0) -> DataFrame:
    """Assign consecutive ``seq`` values to decoded records, ordered by timestamp and then by record ID."""
    sequenced_df = RowOrder.of(records, (), ("arrival_us", "record_id")).running(
        records, seq=preceding_sum(F.lit(1))
    )
    return sequenced_df.select((F.col("seq") + start_seq).alias("seq"), "line")


def with_scan_order(lines: DataFrame) -> DataFrame:
    """Add ``scan_order``, which is consecutive within each split. Must be applied directly to the file scan."""
    return lines.withColumn("scan_order", F.monotonically_increasing_id())


def compute_split_offsets(scanned_df: DataFrame, start_seq: int = 0) -> DataFrame:
    """Compute each file split's line count (``lines``) and its offset from ``scan_order`` to ``seq`` (``shift``)."""
    splits = scanned_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("lines"), F.min("scan_order").alias("first")
    )
    preceding_count = F.sum("lines").over(
        Window.orderBy(*_SPLIT_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.select(
        *_SPLIT_COLUMNS,
        "lines",
        (F.zeroifnull(preceding_count) + start_seq - F.col("first")).alias("shift"),
    )


def assign_line_seq(scanned_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Assign consecutive ``seq`` values to text lines. The lines are not shuffled if Spark broadcasts ``offsets``."""
    return scanned_df.join(offsets, list(_SPLIT_COLUMNS)).selectExpr(
        "scan_order + shift AS seq", "line"
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
