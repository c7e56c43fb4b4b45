"""File and console sinks for query results."""

from __future__ import annotations

import sys
import threading
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.session import new_scratch_path

_CONSOLE_LOCK = threading.Lock()


def write_results(
    results: DataFrame,
    path: str | None = None,
    label: str | None = None,
    file_format: str = "parquet",
    max_rows: int | None = None,
) -> StreamingQuery | None:
    """Write a batch or append-only stream to ``path``. Without a path, print its rows, up to ``max_rows`` if set.

    ``label`` is added as the first column to distinguish a job's outputs. Existing tables are never overwritten.
    Streams checkpoint under ``path``, resume from that checkpoint, and are returned as a running query.
    """

    def show_batch(batch_df: DataFrame, *_: int) -> None:
        return (
            print_rows(batch_df)
            if max_rows is None
            else batch_df.show(max_rows, truncate=False)
        )

    if label is not None:
        results = results.select(F.lit(label).alias("label"), "*")
    if not results.isStreaming:
        return results.write.save(path, file_format) if path else show_batch(results)
    if path:
        return results.writeStream.start(
            path, file_format, checkpointLocation=f"{path}/_checkpoint"
        )
    checkpoint_dir = new_scratch_path(results.sparkSession, "console")
    return results.writeStream.foreachBatch(show_batch).start(
        checkpointLocation=checkpoint_dir
    )


def as_json(*columns: str) -> Column:
    """Serialize columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def print_rows(df: DataFrame, prefix: str = "", max_rows: int | None = None) -> None:
    """Print rows as JSON lines, one partition at a time. If truncated to ``max_rows``, report how many were omitted."""
    json_lines = df.select(as_json("*"))
    with _CONSOLE_LOCK:
        for (line,) in (
            json_lines.toLocalIterator()
            if max_rows is None
            else json_lines.take(max_rows)
        ):
            print(f"{prefix}{line}")
        if max_rows is not None and (omitted_count := df.count() - max_rows) > 0:
            print(f"{prefix}... and {omitted_count} more")
        sys.stdout.flush()


def write_record(spark: SparkSession, path: str, values: Mapping[str, object]) -> None:
    """Write scalars or lists, such as model parameters or metrics, to a new single-row Parquet table."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    spark.range(1, numPartitions=1).select(*columns).write.parquet(path)


def read_record(spark: SparkSession, path: str) -> dict[str, object]:
    """Read a record written by :func:`write_record` as a dict."""
    return spark.read.parquet(path).first().asDict()
