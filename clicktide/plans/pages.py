"""Queries for page traffic and late-arriving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import pages
from clicktide.operators.ranking import format_leaderboard_report
from clicktide.plans.sql_parts import (
    HIGH_WATER_MARK,
    PARSED_ACCESS,
    build_sliding_windows_sql,
    build_top_n_sql,
    build_valid_events_sql,
)
from clicktide.sources.logs import ACCESS
from clicktide.streaming.pages import HotPagesJob, LateRequestsJob, UrlCountsJob
from clicktide.streaming.replay import replay

_IS_PAGE = r"http_method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)\z')"
_PAGES = f"SELECT * FROM access_events WHERE {_IS_PAGE}"


def _build_watermarked_requests_sql(requests_sql: str) -> str:
    return f"SELECT * FROM (SELECT *, {HIGH_WATER_MARK} - 1 AS watermark_s FROM ({requests_sql})) WHERE {_IS_PAGE}"


def _build_accepted_requests_sql(requests_sql: str, allowed_lateness_s: int) -> str:
    return f"""
        SELECT * FROM ({build_sliding_windows_sql(_build_watermarked_requests_sql(requests_sql), 600, 5)})
        WHERE coalesce(watermark_s < window_end_ms // 1000 + {allowed_lateness_s}, true)
    """


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the access log to GET requests for pages, excluding static assets."""
    return pages.filter_page_requests(ACCESS.read(spark, data_dir)).select(
        "seq", "ip", "url", "epoch_s"
    )


PAGE_REQUESTS_SQL = f"SELECT seq, ip, url, epoch_s FROM ({_PAGES})"


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page requests per URL in ten-minute windows sliding every five seconds."""
    return pages.url_view_counts(ACCESS.read(spark, data_dir))


URL_VIEW_COUNTS_SQL = f"SELECT url, window_end_ms, count(*) AS cnt FROM ({build_sliding_windows_sql(_PAGES, 600, 5)}) GROUP BY ALL"


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three pages by requests in ten-minute windows sliding every five seconds, in batch mode."""
    return pages.hot_pages(ACCESS.read(spark, data_dir))


HOT_PAGES_SQL = build_top_n_sql(build_sliding_windows_sql(_PAGES, 600, 5), "url", 3)


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's page leaderboard as a text report."""
    return format_leaderboard_report(
        hot_pages(spark, data_dir), "url", pages.PAGE_LABELS
    )


HOT_PAGES_REPORT_SQL = f"""
    SELECT window_end_ms,
           repeat('=', 42) || chr(10)
           || '窗口结束时间：' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.0') || chr(10)
           || string_agg('NO ' || row_num || ': 页面URL = ' || url || ' 浏览量 =  ' || cnt || chr(10), '' ORDER BY row_num)
           || repeat('=', 42) || chr(10) || chr(10) AS report
    FROM ({HOT_PAGES_SQL}) GROUP BY window_end_ms
"""


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw access log through the streaming job and return its page leaderboard."""
    return replay(HotPagesJob, spark, ACCESS.lines_feed(data_dir)).result()


HOT_PAGES_JOB_SQL = build_top_n_sql(
    _build_accepted_requests_sql(build_valid_events_sql(PARSED_ACCESS), 60), "url", 3
)


def url_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming request counts per URL and window, with one minute of allowed lateness."""
    return replay(UrlCountsJob, spark, ACCESS.feed(data_dir)).result()


URL_COUNTS_WITH_LATENESS_SQL = f"""
    SELECT url, window_end_ms, count(*) AS cnt, count(*) FILTER (watermark_s * 1000 >= window_end_ms) AS late_cnt
    FROM ({_build_accepted_requests_sql("FROM access_events", 60)}) GROUP BY ALL
"""


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed page requests that exceed the allowed lateness for all of their windows."""
    return replay(LateRequestsJob, spark, ACCESS.feed(data_dir)).result()


LATE_REQUESTS_SQL = f"""
    SELECT seq, ip, url, epoch_s, watermark_s FROM ({_build_watermarked_requests_sql("FROM access_events")})
    WHERE floor(epoch_s / 5) * 5 + 600 + 60 <= watermark_s
"""


def url_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated URL counts that each late request triggers in windows that have already fired."""
    return pages.url_count_corrections(ACCESS.read(spark, data_dir))


URL_COUNT_CORRECTIONS_SQL = f"""
    SELECT seq, url, window_end_ms, row_number() OVER (PARTITION BY url, window_end_ms ORDER BY seq) AS cnt
    FROM ({build_sliding_windows_sql(_build_watermarked_requests_sql("FROM access_events"), 600, 5)})
    QUALIFY watermark_s * 1000 >= window_end_ms AND watermark_s * 1000 < window_end_ms + 60000
"""


def hot_pages_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published page leaderboard entries that were revised by late requests."""
    return pages.hot_pages_revisions(ACCESS.read(spark, data_dir))


HOT_PAGES_REVISIONS_SQL = f"""
    WITH a AS ({build_top_n_sql(_build_accepted_requests_sql("FROM access_events", 0), "url", 3)}),
         b AS ({build_top_n_sql(_build_accepted_requests_sql("FROM access_events", 60), "url", 3)})
    SELECT window_end_ms, row_num, a.url AS first_url, a.cnt AS first_cnt, b.url AS final_url, b.cnt AS final_cnt
    FROM a FULL JOIN b USING (window_end_ms, row_num)
    WHERE a.url IS DISTINCT FROM b.url OR a.cnt IS DISTINCT FROM b.cnt
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities within sessions."""
    return pages.page_transitions(ACCESS.read(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    SELECT from_url, url AS to_url, count(*) AS cnt,
           count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability
    FROM (SELECT url, lag(url) OVER visit AS from_url, epoch_s - lag(epoch_s) OVER visit AS gap_s
          FROM ({_PAGES}) WHERE ip IS NOT NULL AND epoch_s IS NOT NULL
          WINDOW visit AS (PARTITION BY ip ORDER BY epoch_s, seq))
    WHERE gap_s <= 1800 GROUP BY from_url, url
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their steady-state probability in the page transition graph."""
    return pages.page_importance(ACCESS.read(spark, data_dir))
