"""Spark session helpers and shared scratch storage for intermediate tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Self, TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clicktide.sources.files import SharedPath

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

T = TypeVar("T")

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "clicktide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys the user has not set."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block, allowing AQE to coalesce its partitions."""
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(SparkFiles.getRootDirectory()).as_uri()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/clicktide/{name}-{uuid.uuid4().hex}"


class ScratchSpace:
    """Manage intermediate tables in the shared directory, where they survive executor loss.

    Tables stored in a ``with`` block are deleted on exit, so results used after the block must not read them lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}

    def store(
        self, rows: DataFrame, name: str, superseding: DataFrame | None = None
    ) -> DataFrame:
        """Write ``rows`` to Parquet, discard the ``superseding`` table, and return the materialized DataFrame."""
        path = new_scratch_path(self._spark, name)
        rows.write.parquet(path)
        stored_df = self._tables[path] = rows.sparkSession.read.schema(
            rows.schema
        ).parquet(path)
        self.discard(superseding)
        return stored_df

    def store_and_measure(
        self,
        rows: DataFrame,
        name: str,
        metric: Column,
        superseding: DataFrame | None = None,
    ) -> tuple[DataFrame, object]:
        """Like :meth:`store`, but also return an aggregate ``metric`` observed during the write."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(observation, metric.alias("value")), name, superseding
        )
        return stored_df, observation.get["value"]

    def discard(self, table: DataFrame | None) -> None:
        """Delete ``table`` if this instance stored it; otherwise do nothing."""
        for path in [
            path for path, stored_df in self._tables.items() if stored_df is table
        ]:
            parent_dir, _, name = path.rpartition("/")
            SharedPath(self._spark, parent_dir).remove(name)
            del self._tables[path]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for table in list(self._tables.values()):
            self.discard(table)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory. The table persists after the call returns."""
    return ScratchSpace(rows.sparkSession).store(rows, name)


def materialize_and_measure(
    rows: DataFrame, name: str, metric: Column
) -> tuple[DataFrame, object]:
    """Like :func:`materialize`, but also return an aggregate ``metric`` observed during the write."""
    return ScratchSpace(rows.sparkSession).store_and_measure(rows, name, metric)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
