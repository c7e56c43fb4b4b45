"""Page view, unique visitor and audience queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide import reports
from clicktide.analytics import audiences, visitors
from clicktide.analytics.ads import blacklisted_users
from clicktide.plans.ads import CLICK_BLACKLIST_SQL
from clicktide.plans.sql_parts import (
    HOUR_END_MS,
    PARSED_BEHAVIOR,
    SHOP_DAY,
    build_sliding_windows_sql,
    build_valid_events_sql,
)
from clicktide.session import new_scratch_path
from clicktide.sources.logs import AD_CLICKS, BEHAVIOR
from clicktide.streaming.replay import replay
from clicktide.streaming.visitors import (
    BitmapVisitorsJob,
    CategoryCountsJob,
    PageViewsJob,
    UniqueVisitorsJob,
)

_HOURLY = f"SELECT *, {HOUR_END_MS} AS window_end_ms FROM behavior_events WHERE epoch_s IS NOT NULL"
_VISITS = f"{_HOURLY} AND behavior = 'pv' AND user_id IS NOT NULL"
_LINE_VISITS = f"SELECT *, {HOUR_END_MS} AS window_end_ms FROM ({build_valid_events_sql(PARSED_BEHAVIOR)}) WHERE behavior = 'pv'"
_BIT_OFFSET = """
    list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')], lambda h, c: (h * 61 + c) % 536870912)
"""


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour in the stored behavior log."""
    return visitors.page_views(BEHAVIOR.read(spark, data_dir))


PAGE_VIEWS_SQL = f"SELECT window_end_ms, count(*) AS cnt FROM ({_HOURLY}) WHERE behavior = 'pv' GROUP BY ALL"


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour using a two-stage salted aggregation."""
    return visitors.page_views_salted(BEHAVIOR.read(spark, data_dir))


PAGE_VIEWS_SALTED_SQL = PAGE_VIEWS_SQL


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hourly unique visitor counts from the stored behavior log."""
    return visitors.unique_visitors(BEHAVIOR.read(spark, data_dir))


UNIQUE_VISITORS_SQL = f"SELECT window_end_ms, count(DISTINCT user_id) AS cnt FROM ({_VISITS}) GROUP BY ALL"


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors in the stored behavior log using a fixed-size bitmap."""
    return visitors.unique_visitors_bitmap(BEHAVIOR.read(spark, data_dir))


UNIQUE_VISITORS_BITMAP_SQL = f"""
    SELECT window_end_ms, count(DISTINCT {_BIT_OFFSET}) AS cnt FROM ({_VISITS}) GROUP BY window_end_ms
"""


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running bitmap visitor count within each hour, with one row per increment."""
    return visitors.unique_visitors_running(BEHAVIOR.read(spark, data_dir))


UNIQUE_VISITORS_RUNNING_SQL = f"""
    SELECT window_end_ms, seq, user_id, row_number() OVER (PARTITION BY window_end_ms ORDER BY seq) AS cnt
    FROM (FROM ({_VISITS}) QUALIFY seq = min(seq) OVER (PARTITION BY window_end_ms, {_BIT_OFFSET}))
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact unique visitor counts over a one-hour window that slides every five minutes."""
    return visitors.sliding_unique_visitors(BEHAVIOR.read(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT window_end_ms, count(DISTINCT user_id) AS cnt
    FROM ({build_sliding_windows_sql(f"SELECT user_id, epoch_s FROM ({_VISITS})", 3600, 300)}) GROUP BY ALL
"""


def bitmap_visitors_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount for three bitmap sizes."""
    return visitors.bitmap_audit(BEHAVIOR.read(spark, data_dir))


BITMAP_VISITORS_AUDIT_SQL = f"""
    SELECT window_end_ms, bits, count(DISTINCT user_id) AS visitors, count(DISTINCT {_BIT_OFFSET} % bits) AS bitmap_visitors,
           visitors - bitmap_visitors AS missed
    FROM ({_VISITS}), unnest([1024, 1048576, 536870912]::BIGINT[]) sizes(bits) GROUP BY window_end_ms, bits
"""


def hourly_traffic_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh and return the table of hourly views, visitors, new visitors and purchases at ``store``."""
    return reports.refresh_traffic_summary(
        BEHAVIOR.read(spark, data_dir), store or new_scratch_path(spark, "traffic")
    )


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
    SELECT window_end_ms,
           count(*) FILTER (behavior = 'pv') AS page_views,
           count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
           count(DISTINCT user_id) FILTER (behavior = 'pv' AND window_end_ms = first_hour) AS new_visitors,
           count(*) FILTER (behavior = 'buy') AS purchases,
           page_views / nullif(visitors, 0) AS views_per_visitor
    FROM ({_HOURLY}) LEFT JOIN (SELECT user_id, min(window_end_ms) AS first_hour FROM ({_VISITS}) GROUP BY ALL)
    USING (user_id) GROUP BY window_end_ms
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention, with cohorts defined by first visit date."""
    return visitors.visitor_retention(BEHAVIOR.read(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
    WITH visits AS (SELECT user_id, {SHOP_DAY} AS visit_day FROM ({_VISITS})),
         members AS (SELECT user_id, min(visit_day) AS cohort_day FROM visits GROUP BY ALL),
         cohorts AS (SELECT cohort_day, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT cohort_day, (visit_day - cohort_day)::INTEGER AS days_later, count(DISTINCT user_id) AS visitors,
           cohort_size, visitors / cohort_size AS retention
    FROM visits JOIN members USING (user_id) JOIN cohorts USING (cohort_day)
    GROUP BY cohort_day, days_later, cohort_size
"""


def traffic_without_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and visitors with and without users who ever exceeded the click cap."""
    return visitors.traffic_excluding_users(
        BEHAVIOR.read(spark, data_dir),
        blacklisted_users(AD_CLICKS.read(spark, data_dir)),
    )


TRAFFIC_WITHOUT_BLACKLISTED_SQL = f"""
    SELECT window_end_ms, count(*) AS page_views, count(DISTINCT user_id) AS visitors,
           count(*) FILTER (listed IS NULL) AS clean_page_views,
           count(DISTINCT user_id) FILTER (listed IS NULL) AS clean_visitors
    FROM ({_HOURLY}) LEFT JOIN (SELECT DISTINCT user_id, true AS listed FROM ({CLICK_BLACKLIST_SQL})) USING (user_id)
    WHERE behavior = 'pv' GROUP BY ALL
"""


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw behavior feed through the streaming job and return hourly page views."""
    return replay(PageViewsJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


PAGE_VIEWS_JOB_SQL = (
    f"SELECT window_end_ms, count(*) AS cnt FROM ({_LINE_VISITS}) GROUP BY ALL"
)


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw behavior feed through the streaming job and return exact hourly unique visitor counts."""
    return replay(UniqueVisitorsJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


UNIQUE_VISITORS_JOB_SQL = f"SELECT window_end_ms, count(DISTINCT user_id) AS cnt FROM ({_LINE_VISITS}) GROUP BY ALL"


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw behavior feed through the streaming job and return hourly bitmap visitor counts."""
    return replay(BitmapVisitorsJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


UNIQUE_VISITORS_BITMAP_JOB_SQL = f"""
    SELECT window_end_ms, count(DISTINCT {_BIT_OFFSET}) AS cnt FROM ({_LINE_VISITS}) GROUP BY window_end_ms
"""


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of event counts by hour, category and behavior after upserting three input batches."""
    return replay(
        CategoryCountsJob, spark, BEHAVIOR.feed(data_dir), deliveries=3
    ).result()


UPSERT_WINDOW_COUNTS_SQL = f"SELECT window_end_ms, category_id, behavior, count(*) AS cnt FROM ({_HOURLY}) GROUP BY ALL"


def visitor_rollup_approx(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate hourly, daily and total unique visitors from hourly HLL sketches persisted at ``store``."""
    return reports.refresh_visitor_rollup(
        BEHAVIOR.read(spark, data_dir), store or new_scratch_path(spark, "sketches")
    )


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of item categories."""
    return audiences.audience_overlap(BEHAVIOR.read(spark, data_dir))
