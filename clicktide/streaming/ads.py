"""Streaming jobs for the ad-click feed."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktide.analytics.ads import (
    CAP_GROUP_KEYS,
    MAX_DAILY_CLICKS,
    PURCHASE_WITHIN_S,
    cap_warnings,
    click_purchase_matches,
    valid_clicks_with_day,
)
from clicktide.analytics.audiences import SKETCH_LG_SIZE
from clicktide.functions.predicates import is_purchase, all_not_null
from clicktide.functions.time import SHOP_ZONE
from clicktide.operators.joins import union_all
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    event_spans,
    explode_spans,
)
from clicktide.session import cached
from clicktide.sources.feeds import Feed
from clicktide.sources.logs import AD_CLICKS
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable, UpsertTable, append_all
from clicktide.streaming.windowing import SpanHistory


@dataclass
class ClickBlacklistJob(MicroBatchJob):
    """Append one warning to ``blacklist`` for each user, ad and day with more than ``cap`` clicks.

    The day is derived from event time in ``time_zone``, so a replay produces the same warnings. ``blacklist_output``
    overrides the table's default location under the job's output path.
    """

    cap: int = MAX_DAILY_CLICKS
    time_zone: str = SHOP_ZONE
    blacklist_output: str | None = field(default=None, compare=False)

    log = AD_CLICKS
    # Location columns required by the output tables.
    places: ClassVar[tuple[str, ...]] = ()

    def declare_tables(self) -> None:
        key_schema = "user_id bigint, ad_id bigint, click_day date"
        self.blacklist = BatchTable(
            self.spark,
            self.blacklist_output or self.path("blacklist"),
            f"{key_schema}, seq bigint, epoch_s bigint, warning string",
        )
        self.tallies = BatchTable(
            self.spark,
            self.path("_state/tallies"),
            f"{key_schema}, day int, clicks bigint",
            extent="day",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        clicks = valid_clicks_with_day(events, self.time_zone)
        return clicks.select(
            *CAP_GROUP_KEYS,
            "seq",
            "epoch_s",
            *self.places,
            F.unix_date("click_day").alias("day"),
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        increments = self.tallies.near(events, batch_id, CAP_GROUP_KEYS)
        prior_counts = increments.groupBy(*CAP_GROUP_KEYS).agg(
            F.sum("clicks").alias("earlier")
        )
        first_clicks = top_n_per_group(
            events, CAP_GROUP_KEYS, ["seq"], self.cap + 1
        ).join(prior_counts, list(CAP_GROUP_KEYS), "left")
        numbered = first_clicks.withColumn(
            "row_num", F.expr("row_num + zeroifnull(earlier)")
        )
        with cached(numbered.filter(F.col("row_num") <= self.cap + 1)) as clicks:
            batch_counts = clicks.groupBy(*CAP_GROUP_KEYS).agg(
                F.max("day").alias("day"), F.count("*").alias("clicks")
            )
            append_all(
                {self.tallies: batch_counts} | self.outputs(clicks, batch_id), batch_id
            )

    def outputs(self, clicks: DataFrame, batch_id: int) -> dict[BatchTable, DataFrame]:
        """Return the rows to write to each output table, given the batch's clicks with ``row_num <= cap + 1``."""
        return {self.blacklist: cap_warnings(clicks, self.cap)}

    def result(self) -> DataFrame:
        return self.blacklist.read()


@dataclass
class BillableClicksJob(ClickBlacklistJob):
    """Append clicks within the daily cap to ``clicks``, and emit a warning when the cap is exceeded."""

    places = ("province", "city")

    def declare_tables(self) -> None:
        super().declare_tables()
        self.clicks = BatchTable(
            self.spark, self.path("clicks"), f"{self.log.schema}, click_day date"
        )

    def outputs(self, clicks: DataFrame, batch_id: int) -> dict[BatchTable, DataFrame]:
        return super().outputs(clicks, batch_id) | {
            self.clicks: clicks.filter(F.col("row_num") <= self.cap)
        }

    def result(self) -> DataFrame:
        return self.clicks.read()


@dataclass
class AdClicksByProvinceJob(ClickBlacklistJob):
    """Upsert click counts per province and sliding window into ``counts``.

    Clicks over the daily cap are excluded and trigger a warning.
    """

    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s

    places = ("province",)

    def declare_tables(self) -> None:
        super().declare_tables()
        schema = "province string, window_end_ms bigint, cnt bigint"
        self.counts = UpsertTable(
            self.spark, self.path("counts"), schema, ["province", "window_end_ms"]
        )
        self.spans = SpanHistory(
            self.spark, self.path("_state/spans"), "province string"
        )

    def outputs(self, clicks: DataFrame, batch_id: int) -> dict[BatchTable, DataFrame]:
        accepted = clicks.filter(F.col("row_num") <= self.cap)
        windows = SlidingWindows(self.window_s, self.slide_s)
        updated_counts = self.spans.revised_counts(
            accepted, ["province"], windows, batch_id
        )
        return super().outputs(clicks, batch_id) | {self.counts: updated_counts}

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class AdReachJob(MicroBatchJob):
    """Upsert click counts and approximate distinct user counts per province and sliding window into ``reach``.

    Each click updates one bounded-size HyperLogLog sketch for its slide interval. Sketches are then merged per window.
    """

    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s
    sketch_lg_size: int = SKETCH_LG_SIZE

    log = AD_CLICKS

    def declare_tables(self) -> None:
        schema = "province string, window_end_ms bigint, cnt bigint, reach bigint"
        self.reach = UpsertTable(
            self.spark, self.path("reach"), schema, ["province", "window_end_ms"]
        )
        self.sketches = SpanHistory(
            self.spark, self.path("_state/sketches"), "province string, users binary"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(all_not_null("user_id", "epoch_s")).select(
            "user_id", "province", "epoch_s"
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        windows = SlidingWindows(self.window_s, self.slide_s)
        by_slide = event_spans(events, windows).groupBy(
            "province", "first_window", "last_window"
        )
        user_sketch = F.hll_sketch_agg("user_id", self.sketch_lg_size).alias("users")
        spans = self.sketches.revise(
            by_slide.agg(F.count("*").alias("cnt"), user_sketch), batch_id
        )
        window_stats = (
            explode_spans(spans, ["province"], windows, ["cnt", "users", "fresh"])
            .groupBy("province", "window_end_ms")
            .agg(
                F.sum("cnt").alias("cnt"),
                F.hll_sketch_estimate(F.hll_union_agg("users")).alias("reach"),
                F.max("fresh").alias("fresh"),
            )
        )
        self.reach.append(window_stats.filter("fresh = 1"), batch_id)

    def result(self) -> DataFrame:
        return self.reach.read()


@dataclass
class ClickPurchaseJob(MicroBatchJob):
    """Join ad clicks to the same user's purchases in the next ``within_s`` seconds, and append them to ``matches``.

    ``feed`` provides typed clicks and ``behavior_feed`` provides typed behavior events. One query reads both, so they
    share a checkpoint. A match is emitted as soon as both events have arrived, regardless of the lag between feeds.
    """

    behavior_feed: Feed = field(compare=False)
    within_s: int = PURCHASE_WITHIN_S

    log = AD_CLICKS
    formats = ("events",)

    def declare_tables(self) -> None:
        self.matches = BatchTable(
            self.spark,
            self.path("matches"),
            "click_seq bigint, buy_seq bigint, user_id bigint, ad_id bigint, item_id bigint, delay_s bigint",
        )
        self.history = BatchTable(
            self.spark,
            self.path("_state/events"),
            "seq bigint, user_id bigint, epoch_s bigint, behavior string, ad_id bigint, item_id bigint",
            extent="epoch_s",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        common_cols = ["seq", "user_id", "epoch_s"]
        clicks = self.feed.stream(self.spark).selectExpr(
            *common_cols, "'click' AS behavior", "ad_id"
        )
        purchases = (
            self.behavior_feed.stream(self.spark)
            .filter(is_purchase())
            .select(*common_cols, "behavior", "item_id")
        )
        events = union_all([clicks, purchases]).filter(
            all_not_null("user_id", "epoch_s")
        )
        return {"main": events.writeStream.foreachBatch(self.process)}

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.history.append(events, batch_id)
        new_events = self.history.batch(batch_id)
        prior_events = self.history.near(
            new_events, batch_id, ["user_id"], self.within_s
        )
        new_click_matches = click_purchase_matches(
            new_events.filter(~is_purchase()),
            new_events.unionByName(prior_events),
            self.within_s,
        )
        prior_click_matches = click_purchase_matches(
            prior_events.filter(~is_purchase()), new_events, self.within_s
        )
        self.matches.append(
            new_click_matches.unionByName(prior_click_matches), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
