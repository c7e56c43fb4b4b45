"""Recurring batch jobs that update tables without overwriting the output of earlier runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.audiences import hourly_visitor_sketches, roll_up_visitors
from clicktide.analytics.quality import acceptance_counts, bad_lines
from clicktide.analytics.visitors import hourly_traffic_summary
from clicktide.sources.lines import LineLayout
from clicktide.streaming.tables import BatchTable, UpsertTable


def refresh_traffic_summary(events: DataFrame, path: str) -> DataFrame:
    """Aggregate the full behavior log by hour, upsert the results into the table at ``path``, and return the table."""
    return _upsert_hourly_rows(hourly_traffic_summary(events), path)


def refresh_visitor_rollup(events: DataFrame, path: str) -> DataFrame:
    """Merge the visitors in ``events`` into the hourly HLL sketches at ``path`` and roll up all stored hours.

    ``events`` may be any incremental batch, including a partial hour. The merge is idempotent.
    """
    new_sketches = hourly_visitor_sketches(events)
    existing_sketches = (
        _get_hourly_table(new_sketches, path)
        .read()
        .join(new_sketches, "window_end_ms", "left_semi")
    )
    merged_sketches = (
        new_sketches.union(existing_sketches)
        .groupBy("window_end_ms")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return roll_up_visitors(_upsert_hourly_rows(merged_sketches, path))


def quarantine(
    feeds: Mapping[str, tuple[DataFrame, LineLayout]], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the feeds and return the rejected lines and the accepted and rejected counts per feed.

    Each run appends a batch to the ``output_dir/lines`` and ``output_dir/counts`` tables.
    """
    rejected_df = bad_lines(feeds)
    lines_table = BatchTable(
        rejected_df.sparkSession,
        f"{output_dir}/lines",
        "feed string, seq bigint, line string, reason string",
    )
    counts_table = BatchTable(
        rejected_df.sparkSession,
        f"{output_dir}/counts",
        "feed string, accepted bigint, rejected bigint",
    )
    batch_id = _get_next_batch_id(lines_table)
    lines_table.append(rejected_df, batch_id)
    counts_table.append(
        acceptance_counts(
            {name: feed for name, (feed, _) in feeds.items()},
            lines_table.batch(batch_id),
        ),
        batch_id,
    )
    return lines_table.batch(batch_id), counts_table.batch(batch_id)


def _get_hourly_table(hourly_df: DataFrame, path: str) -> UpsertTable:
    return UpsertTable(
        hourly_df.sparkSession, path, hourly_df.schema.toDDL(), ["window_end_ms"]
    )


def _upsert_hourly_rows(hourly_df: DataFrame, path: str) -> DataFrame:
    table = _get_hourly_table(hourly_df, path)
    table.append(hourly_df, _get_next_batch_id(table))
    return table.read()


def _get_next_batch_id(table: BatchTable) -> int:
    return max(table.batch_ids(), default=-1) + 1
