"""Page traffic analytics on the access log. Requests are not deduplicated, and URLs are not normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import MINUTE_S, floor_div
from clicktide.operators.filters import drop_static_assets, filter_events
from clicktide.operators.graph import page_rank
from clicktide.operators.joins import lookup_join
from clicktide.operators.lateness import LatenessPolicy, with_high_water_mark
from clicktide.operators.ordered import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    RowOrder,
    with_row_number,
)
from clicktide.operators.ranking import ReportLabels
from clicktide.operators.windows import (
    SlidingWindows,
    clip_spans,
    event_spans,
    explode_spans,
    sliding_counts,
    top_n_of_spans,
    sum_per_window,
)
from clicktide.session import materialize

TOP_PAGES = 3
PAGE_WINDOWS = SlidingWindows(10 * MINUTE_S, 5)
PAGE_LATENESS = LatenessPolicy(PAGE_WINDOWS, delay_s=1, lateness_s=MINUTE_S)
TRANSITION_GAP_S = 30 * MINUTE_S

# Page report labels, in Chinese: "window end time", "page URL" and "views".
PAGE_LABELS = ReportLabels(
    window_end="窗口结束时间：", key="页面URL = ", count="浏览量 =  "
)


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Keep GET requests, excluding static assets (style sheets, scripts, PNG images and icons)."""
    return drop_static_assets(filter_events(requests, "http_method", "GET"))


def url_view_counts(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS
) -> DataFrame:
    """Count page requests per URL and window, regardless of lateness: ``url``, ``window_end_ms``, ``cnt``."""
    return sliding_counts(filter_page_requests(requests), ["url"], windows)


def hot_pages(
    requests: DataFrame, n: int = TOP_PAGES, windows: SlidingWindows = PAGE_WINDOWS
) -> DataFrame:
    """Return the top ``n`` pages by request count per window, regardless of lateness."""
    return top_n_of_spans(
        event_spans(filter_page_requests(requests), windows), "url", windows, n
    )


def page_requests_with_high_watermark(
    requests: DataFrame, initial_s: int | None = None
) -> DataFrame:
    """Return timestamped page requests with ``high_mark_s``. Non-page requests also advance the high watermark."""
    return filter_page_requests(with_high_water_mark(requests, initial_s)).select(
        "seq", "ip", "url", "epoch_s", "high_mark_s"
    )


def dropped_late_requests(
    watermarked: DataFrame, policy: LatenessPolicy = PAGE_LATENESS
) -> DataFrame:
    """Return requests that arrived after all their windows expired, with the ``watermark_s`` at arrival."""
    return (
        watermarked.filter(policy.is_too_late())
        .withColumn("watermark_s", policy.watermark_s())
        .drop("high_mark_s")
    )


def url_counts_with_lateness(
    requests: DataFrame, policy: LatenessPolicy = PAGE_LATENESS
) -> DataFrame:
    """Replay the log to get a streaming job's final counts. ``late_cnt`` counts arrivals after the window fired."""
    spans = policy.accepted_spans(page_requests_with_high_watermark(requests))
    return sum_per_window(spans, ["url"], policy.windows, ["cnt", "late_cnt"])


def url_count_corrections(
    requests: DataFrame, policy: LatenessPolicy = PAGE_LATENESS
) -> DataFrame:
    """Return the updated ``cnt`` for each late request in each window that had fired but not expired.

    The watermark never decreases, so all on-time requests for a window arrive before its first late request. The
    updated count is therefore the on-time count plus the request's row number among the late requests.
    """
    windows = policy.windows
    group_keys = ["url", "window_end_ms"]
    watermarked = materialize(
        page_requests_with_high_watermark(requests).drop("ip"), "marked-requests"
    )
    late_spans = policy.late_spans(watermarked)
    late_requests = explode_spans(late_spans, ["seq", "url"], windows)
    ranked_requests = with_row_number(late_requests, group_keys, ARRIVAL_ORDER, "place")

    # Requests share a window only if they are less than one window length apart, so most can be pruned before counting.
    time_bucket = floor_div("epoch_s", windows.size_s)
    candidate_buckets = late_spans.select(
        "url", F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("period")
    ).distinct()
    candidates = lookup_join(
        watermarked.withColumn("period", time_bucket),
        candidate_buckets,
        ["url", "period"],
        "left_semi",
    )
    on_time_counts = sum_per_window(
        policy.on_time_spans(candidates), ["url"], windows
    ).withColumnRenamed("cnt", "on_time")
    # Force a sort-merge join: Spark's size estimate ignores the window expansion, so it would broadcast a huge table.
    corrected = lookup_join(
        ranked_requests, on_time_counts.hint("merge"), group_keys, "left"
    )
    return corrected.selectExpr(
        "seq", *group_keys, "zeroifnull(on_time) + place AS cnt"
    )


def hot_pages_revisions(
    requests: DataFrame, n: int = TOP_PAGES, policy: LatenessPolicy = PAGE_LATENESS
) -> DataFrame:
    """Return the ranks at which a window's final leaderboard differs from the one emitted when it first fired."""
    spans = event_spans(page_requests_with_high_watermark(requests), policy.windows)
    versioned_spans = spans.withColumn("is_final", F.explode(F.lit([False, True])))
    first_window = F.when(F.col("is_final"), policy.first_unexpired()).otherwise(
        policy.first_unfired()
    )
    leaderboards = top_n_of_spans(
        clip_spans(versioned_spans, first=first_window),
        "url",
        policy.windows,
        n,
        groups=["is_final"],
    )
    comparison = leaderboards.groupBy("window_end_ms", "row_num").agg(
        F.expr("max(url) FILTER (WHERE NOT is_final) AS first_url"),
        F.expr("max(cnt) FILTER (WHERE NOT is_final) AS first_cnt"),
        F.expr("max(url) FILTER (WHERE is_final) AS final_url"),
        F.expr("max(cnt) FILTER (WHERE is_final) AS final_cnt"),
    )
    return comparison.filter(
        "NOT (first_url <=> final_url AND first_cnt <=> final_cnt)"
    )


def page_transitions(requests: DataFrame, gap_s: int = TRANSITION_GAP_S) -> DataFrame:
    """Count page-to-page transitions within ``gap_s`` and compute each transition's ``probability``."""
    return _with_probability(_transition_counts(requests, gap_s))


def page_importance(
    requests: DataFrame, gap_s: int = TRANSITION_GAP_S, damping: float = 0.85
) -> DataFrame:
    """Compute each page's PageRank ``score`` in the page transition graph."""
    transition_counts = _transition_counts(requests, gap_s)
    nodes = transition_counts.selectExpr("to_url AS node").distinct()
    edges = _with_probability(transition_counts).selectExpr(
        "from_url AS source", "to_url AS target", "probability"
    )
    return page_rank(nodes, edges, damping).withColumnRenamed("node", "url")


def _transition_counts(requests: DataFrame, gap_s: int) -> DataFrame:
    """Count page requests by ``to_url`` and ``from_url`` (the same IP's previous page, or null at session start)."""
    page_views = (
        filter_page_requests(requests)
        .filter(all_not_null("ip", "epoch_s"))
        .select("ip", "url", *EVENT_TIME_ORDER)
    )
    lagged = RowOrder.of(page_views, ["ip"], EVENT_TIME_ORDER).previous(
        page_views, F.struct("url", "epoch_s"), ["before"]
    )
    from_url = F.when(F.expr("epoch_s - before.epoch_s") <= gap_s, F.col("before.url"))
    counts = lagged.groupBy(
        from_url.alias("from_url"), F.col("url").alias("to_url")
    ).agg(F.count("*").alias("cnt"))
    return materialize(counts, "page-moves")


def _with_probability(transition_counts: DataFrame) -> DataFrame:
    transitions = transition_counts.filter(all_not_null("from_url"))
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("cnt").alias("departures")
    )
    return lookup_join(transitions, outgoing_totals, ["from_url"]).selectExpr(
        *transitions.columns, "cnt / departures AS probability"
    )
