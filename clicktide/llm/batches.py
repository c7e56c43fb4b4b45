"""Utilities for applying NumPy and Arrow functions to a column in size-limited blocks."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
# Takes a block of values and returns one sequence of the same length per output column.
BatchProcessor = Callable[[pa.Array], Sequence]

BLOCK_BYTES = 1 << 20

_BUFFER_SETTINGS = {
    # Allocations round up to a power of two, so stay just below one. The JVM pools and reuses buffers of this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1800k",
    # Each vectored I/O thread retains a buffer the size of its largest read, and the text is a single column anyway.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_BATCHES_PER_RELEASE = 8


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def scratch_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def limit_buffers(spark: SparkSession) -> None:
    """Limit the off-heap buffers used for text data, without overriding the user's settings."""
    for key, value in _BUFFER_SETTINGS.items():
        if all(
            spark.conf.get(conf_key, None) is None
            for conf_key in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_column_batches(
    df: DataFrame,
    source: Column,
    ddl: str,
    factory: Callable[[], BatchProcessor],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a batch processor to ``source``, adding or replacing the output columns declared in ``ddl``.

    Each task calls ``factory`` once to create its processor. Only ``source`` leaves the JVM, and nothing is shuffled.
    """
    limit_buffers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = factory()
        for block in iter_task_blocks(batches, block_bytes):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(processor(block), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = scratch_name("derived")
    output_columns = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, batch_udf(source))
        .withColumns(output_columns)
        .drop(result_col)
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``factory`` per Python worker so that consecutive tasks reuse its result, such as a warm cache."""
    # Each worker process keeps its own copy of a broadcast value for as long as its tasks use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_task_blocks(
    batches: Iterator[pa.Array | pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator:
    """Split a task's input into :func:`blocks`, periodically releasing memory from earlier tasks and batches."""
    for batch_index, batch in enumerate(batches):
        if batch_index == 0 and batch.nbytes > BLOCK_BYTES:
            gc.collect()
        if batch_index % _BATCHES_PER_RELEASE == 0:
            release_memory()
        yield from blocks(batch, max_bytes)


def blocks(values: pa.Array | pa.RecordBatch, max_bytes: int = BLOCK_BYTES) -> Iterator:
    """Split values into non-empty blocks of at most ``max_bytes``. An oversized value gets its own block."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from blocks(values[: len(values) // 2], max_bytes)
        yield from blocks(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of non-null string or binary values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive ``bounds``."""
    data, offsets = flatten_bytes(parts)
    return unflatten_bytes(data, offsets[bounds]).cast(pa.binary())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
