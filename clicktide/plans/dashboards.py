"""Ad hoc analysis and dashboard queries that span several logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_S
from clicktide.operators.joins import union_all
from clicktide.plans.sql_parts import HOUR_END_MS, build_sliding_windows_sql
from clicktide.session import run_concurrently
from clicktide.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR
from clicktide.sources.sinks import as_json
from clicktide.sources.views import register_logs
from clicktide.streaming.ads import AdClicksByProvinceJob
from clicktide.streaming.live import LiveItemsJob, LivePagesJob
from clicktide.streaming.pages import HotPagesJob
from clicktide.streaming.ranking_sql import RankingSqlJob
from clicktide.streaming.replay import replay

VIEW_PREFIX = "timed_"

HOURLY_ACTIVITY_STATEMENT = """
    WITH activity AS (
        SELECT 'behavior' AS feed, behavior AS kind, CAST(user_id AS STRING) AS actor, ts FROM timed_behavior_events
        UNION ALL SELECT 'access', http_method, ip, ts FROM timed_access_events
        UNION ALL SELECT 'ad_click', province, CAST(user_id AS STRING), ts FROM timed_ad_click_events
        UNION ALL SELECT 'login', login_state, CAST(user_id AS STRING), ts FROM timed_login_events
        UNION ALL SELECT 'order', event_type, CAST(order_id AS STRING), ts FROM timed_order_events
        UNION ALL SELECT 'marketing', behavior, CAST(user_id AS STRING), ts FROM timed_marketing_events
    ), actors AS (
        SELECT feed, kind, actor, window, count(*) AS events
        FROM activity GROUP BY feed, kind, actor, window(ts, '1 hour')
    )
    SELECT feed, kind, unix_millis(window.end) AS window_end_ms, sum(events) AS events, count(actor) AS actors
    FROM actors GROUP BY feed, kind, window
"""


def adhoc_event_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = HOURLY_ACTIVITY_STATEMENT,
    streaming: bool = False,
    watermark_s: int | None = None,
) -> DataFrame:
    """Run ad hoc SQL over the six logs. The default query counts hourly events and actors by log and kind.

    Each log is registered as the view ``timed_<table>``, with event-time column ``ts``. With ``streaming`` the views
    are streams with a watermark delay of ``watermark_s`` seconds.
    """
    register_logs(spark, data_dir, VIEW_PREFIX, streaming, watermark_s)
    return spark.sql(statement)


ADHOC_EVENT_SQL_SQL = f"""
    SELECT feed, kind, {HOUR_END_MS} AS window_end_ms, count(*) AS events, count(DISTINCT actor) AS actors FROM (
        SELECT 'behavior' AS feed, behavior AS kind, user_id::VARCHAR AS actor, epoch_s FROM behavior_events
        UNION ALL SELECT 'access', http_method, ip, epoch_s FROM access_events
        UNION ALL SELECT 'ad_click', province, user_id::VARCHAR, epoch_s FROM ad_click_events
        UNION ALL SELECT 'login', login_state, user_id::VARCHAR, epoch_s FROM login_events
        UNION ALL SELECT 'order', event_type, order_id::VARCHAR, epoch_s FROM order_events
        UNION ALL SELECT 'marketing', behavior, user_id::VARCHAR, floor(epoch_ms / 1000)::BIGINT FROM marketing_events)
    WHERE epoch_s IS NOT NULL GROUP BY ALL
"""


def live_leaderboard_updates(
    spark: SparkSession, data_dir: str, num_refreshes: int = 3
) -> DataFrame:
    """Return the provisional item and page leaderboards for open windows after each replayed batch of the logs."""
    items_job, pages_job = run_concurrently(
        spark,
        lambda: replay(LiveItemsJob, spark, BEHAVIOR.feed(data_dir), num_refreshes),
        lambda: replay(LivePagesJob, spark, ACCESS.feed(data_dir), num_refreshes),
    )
    common_cols = ["refresh", "as_of_s", "window_end_ms", "row_num"]
    return union_all(
        [
            items_job.result().selectExpr(
                "'items' AS board",
                *common_cols,
                "CAST(item_id AS STRING) AS entry",
                "cnt",
            ),
            pages_job.result().selectExpr(
                "'pages' AS board", *common_cols, "url AS entry", "cnt"
            ),
        ]
    )


UNBOUGHT_CARTS_STATEMENT = """
    WITH counts AS (
        SELECT unix_millis(window.end) AS window_end_ms, item_id,
               count_if(behavior = 'cart') AS carts, count_if(behavior = 'buy') AS purchases
        FROM behavior_stream WHERE behavior IN ('cart', 'buy') AND item_id IS NOT NULL
        GROUP BY window(ts, '1 hour', '5 minutes'), item_id
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY carts - purchases DESC, item_id) AS row_num
        FROM counts
    )
    SELECT window_end_ms, CAST(row_num AS BIGINT) AS row_num, item_id, carts, purchases FROM ranked WHERE row_num <= 5
"""


def ranking_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a SQL ranking as a changelog: the top five items by cart adds minus purchases per sliding hour."""
    options = {"statement": UNBOUGHT_CARTS_STATEMENT, "longest_window_s": HOUR_S}
    return replay(
        RankingSqlJob, spark, BEHAVIOR.feed(data_dir), deliveries=3, **options
    ).result()


RANKING_SQL_JOB_SQL = f"""
    SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY purchases - carts, item_id) AS row_num,
           item_id, carts, purchases
    FROM (SELECT window_end_ms, item_id, count(*) FILTER (behavior = 'cart') AS carts,
                 count(*) FILTER (behavior = 'buy') AS purchases
          FROM ({build_sliding_windows_sql("FROM behavior_events WHERE item_id IS NOT NULL", 3600, 300)}) GROUP BY ALL)
    WHERE carts + purchases > 0 QUALIFY row_num <= 5
"""


def console_results_job(
    spark: SparkSession, data_dir: str, preview: int | None = 3
) -> DataFrame:
    """Run the page and ad jobs with console output and return every emitted row as JSON text.

    The console shows ``preview`` rows of each batch, or all rows if ``None``. The result always includes all rows.
    """
    jobs = {
        "hot-pages": (HotPagesJob, ACCESS),
        "ad-clicks-by-province": (AdClicksByProvinceJob, AD_CLICKS),
    }
    output_dfs = []
    for name, (job_type, log) in jobs.items():
        job = replay(
            job_type, spark, log.lines_feed(data_dir), console=True, preview=preview
        )
        for label, table in job.outputs_by_label().items():
            entries = table.entries()
            text = as_json(*entries.drop("batch").columns).alias("text")
            output_dfs.append(
                entries.select(
                    F.lit(name).alias("job"), F.lit(label).alias("label"), "batch", text
                )
            )
    return union_all(output_dfs)
