"""Queries for ingesting, publishing, cleaning and profiling the event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide import reports
from clicktide.analytics import quality
from clicktide.functions.time import DAY_S
from clicktide.plans.sql_parts import (
    HIGH_WATER_MARK,
    PARSED_ACCESS,
    PARSED_AD_CLICKS,
    PARSED_BEHAVIOR,
    PARSED_LOGINS,
    PARSED_ORDERS,
    build_valid_events_sql,
)
from clicktide.session import new_scratch_path
from clicktide.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    SEQUENCED_LOGS,
    EventLog,
)
from clicktide.streaming.archive import BehaviorArchiveJob
from clicktide.streaming.file_drop import export_and_ingest
from clicktide.streaming.replay import replay
from clicktide.streaming.transport import (
    DedupeEventsJob,
    IngestJob,
    LandMessagesJob,
    PublishBehaviorJob,
)

_TS = "make_timestamp(epoch_s * 1000000) AS ts"


def _ingest(spark: SparkSession, data_dir: str, log: EventLog) -> DataFrame:
    return replay(IngestJob, spark, log.lines_feed(data_dir), log=log).result()


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw behavior lines into a typed table."""
    return _ingest(spark, data_dir, BEHAVIOR)


INGEST_BEHAVIOR_SQL = f"SELECT * EXCLUDE (epoch_s), {_TS} FROM ({build_valid_events_sql(PARSED_BEHAVIOR)})"


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw access log into a typed table."""
    return _ingest(spark, data_dir, ACCESS)


INGEST_ACCESS_LOG_SQL = f"SELECT seq, ip, ident, {_TS}, http_method, url FROM ({build_valid_events_sql(PARSED_ACCESS)})"


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw ad-click lines into a typed table."""
    return _ingest(spark, data_dir, AD_CLICKS)


INGEST_AD_CLICKS_SQL = f"SELECT * EXCLUDE (epoch_s), {_TS} FROM ({build_valid_events_sql(PARSED_AD_CLICKS)})"


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw login lines into a typed table."""
    return _ingest(spark, data_dir, LOGINS)


INGEST_LOGINS_SQL = (
    f"SELECT * EXCLUDE (epoch_s), {_TS} FROM ({build_valid_events_sql(PARSED_LOGINS)})"
)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw order lines into a typed table."""
    return _ingest(spark, data_dir, ORDERS)


INGEST_ORDERS_SQL = (
    f"SELECT * EXCLUDE (epoch_s), {_TS} FROM ({build_valid_events_sql(PARSED_ORDERS)})"
)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from the five raw feeds in ``output_dir`` and return them with rejection reasons."""
    feeds = {
        log.lines_table: (log.lines_feed(data_dir).read(spark), log.layout)
        for log in SEQUENCED_LOGS
    }
    bad_lines, _ = reports.quarantine(
        feeds, output_dir or new_scratch_path(spark, "quarantine")
    )
    return bad_lines


QUARANTINE_BAD_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{log.lines_table}' AS feed, seq, line, reason FROM ({parsed_sql}) WHERE reason IS NOT NULL"
    for log, parsed_sql in (
        (BEHAVIOR, PARSED_BEHAVIOR),
        (ACCESS, PARSED_ACCESS),
        (AD_CLICKS, PARSED_AD_CLICKS),
        (LOGINS, PARSED_LOGINS),
        (ORDERS, PARSED_ORDERS),
    )
)


def publish_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored behavior events as comma-separated messages and read them back."""
    return replay(PublishBehaviorJob, spark, BEHAVIOR.feed(data_dir)).result()


PUBLISH_BEHAVIOR_JOB_SQL = r"""
    SELECT concat(user_id, ',', item_id, ',', category_id, ',', behavior, ',', epoch_s) AS message
    FROM behavior_events WHERE behavior IS NULL OR NOT regexp_matches(behavior, '[,\r\n]')
"""


def text_files_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export behavior events to text files in three batches, the last backdated a year, and re-ingest them."""
    output_dir = output_dir or new_scratch_path(spark, "text-files")
    job = export_and_ingest(
        BEHAVIOR.read(spark, data_dir),
        f"{output_dir}/files",
        f"{output_dir}/tables",
        (0, 0, 366 * DAY_S),
    )
    return job.result().selectExpr(
        "user_id", "item_id", "category_id", "behavior", "unix_seconds(ts) AS epoch_s"
    )


TEXT_FILES_JOB_SQL = r"""
    SELECT user_id, item_id, category_id, coalesce(behavior, '') AS behavior, epoch_s FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s BETWEEN 0 AND 9999999999
      AND NOT regexp_matches(coalesce(behavior, ''), '[,\r\n]')
"""


def behavior_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-partitioned archive of stored and streamed behavior events after small-file compaction."""
    options = {"archive": BEHAVIOR.feed(data_dir).path, "merge_every": 2}
    return replay(
        BehaviorArchiveJob,
        spark,
        BEHAVIOR.lines_feed(data_dir),
        deliveries=3,
        **options,
    ).result()


BEHAVIOR_ARCHIVE_JOB_SQL = f"""
    SELECT *, CASE WHEN epoch_s BETWEEN 0 AND 9999999999
                   THEN DATE '1970-01-01' + (epoch_s // 86400)::INTEGER END AS event_day
    FROM (SELECT 'behavior_events' AS source, seq, user_id, item_id, category_id, behavior, epoch_s FROM behavior_events
          UNION ALL SELECT DISTINCT 'behavior_lines', * FROM ({build_valid_events_sql(PARSED_BEHAVIOR)}))
"""


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages from the behavior topic, deduplicating redeliveries."""
    return replay(LandMessagesJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


LAND_TOPIC_MESSAGES_SQL = "SELECT DISTINCT seq, line FROM behavior_lines"


def dedupe_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate behavior events resent by producers."""
    return replay(DedupeEventsJob, spark, BEHAVIOR.feed(data_dir)).result()


DEDUPE_RESENT_EVENTS_SQL = (
    "SELECT DISTINCT * EXCLUDE (seq) FROM behavior_events WHERE epoch_s IS NOT NULL"
)


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behavior events that arrived after an event with a later event time."""
    return quality.out_of_order_events(BEHAVIOR.read(spark, data_dir))


OUT_OF_ORDER_EVENTS_SQL = f"""
    SELECT seq, epoch_s, {HIGH_WATER_MARK} - epoch_s AS behind_s FROM behavior_events QUALIFY behind_s > 0
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per log to help tune watermark delays and allowed lateness."""
    return quality.lateness_profile(
        {log.table: log.read(spark, data_dir) for log in SEQUENCED_LOGS}
    )


_LAGS = " UNION ALL ".join(
    f"SELECT '{log.table}' AS feed, greatest({HIGH_WATER_MARK} - epoch_s, 0) AS lag_s FROM {log.table} WHERE epoch_s NOT NULL"
    for log in SEQUENCED_LOGS
)
LATENESS_PROFILE_SQL = f"""
    SELECT feed, count(*) AS events, count(*) FILTER (lag_s > 0) AS over_0s, count(*) FILTER (lag_s > 1) AS over_1s,
           count(*) FILTER (lag_s > 3) AS over_3s, count(*) FILTER (lag_s > 60) AS over_60s,
           count(*) FILTER (lag_s > 660) AS over_660s, max(lag_s) AS max_lag_s
    FROM ({_LAGS}) GROUP BY feed
"""
