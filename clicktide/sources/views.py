"""Register event tables and streams as temporary SQL views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import with_event_time
from clicktide.sources.logs import MARKETING, SEQUENCED_LOGS


def register_events(
    events: DataFrame,
    view_name: str,
    columns: Sequence[str] | None = None,
    watermark_s: int | None = None,
) -> DataFrame:
    """Register a table or stream as a temporary view with ``columns`` (default: all) and the event time ``ts``.

    ``ts`` is derived from ``epoch_s`` or ``epoch_ms``, so SQL can group by ``window(ts, ...)``. Queries on a streaming
    view are also streaming; ``watermark_s`` is the watermark delay in seconds for finalizing windows and evicting state.
    """
    unit = "s" if "epoch_s" in events.columns else "ms"
    view = with_event_time(events, f"epoch_{unit}", unit).select(
        *(columns or events.columns), "ts"
    )
    if watermark_s is not None:
        view = view.withWatermark("ts", f"{watermark_s} seconds")
    view.createOrReplaceTempView(view_name)
    return view


def register_logs(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "",
    streaming: bool = False,
    watermark_s: int | None = None,
) -> None:
    """Register each typed log in ``data_dir`` as a temporary view named ``prefix`` followed by its table name."""
    for log in (*SEQUENCED_LOGS, MARKETING):
        feed = log.feed(data_dir)
        events = feed.stream(spark) if streaming else feed.read(spark)
        register_events(events, prefix + log.table, watermark_s=watermark_s)
