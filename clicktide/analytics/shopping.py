"""Shopping analytics over behavior events: sessionization, conversion funnels and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_purchase, is_view, all_not_null
from clicktide.functions.time import MINUTE_S, floor_div
from clicktide.operators.filters import filter_events
from clicktide.operators.intervals import merge_intervals
from clicktide.operators.joins import union_all
from clicktide.operators.ordered import EVENT_TIME_ORDER
from clicktide.operators.patterns import advance_funnel, with_next_match

SESSION_GAP_S = 30 * MINUTE_S
CHECKOUT_WITHIN_S = 15 * MINUTE_S

USER_ITEM_KEYS = ("user_id", "item_id")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the users per item who reach each funnel stage in order: view, add to cart, purchase."""
    valid_events = events.filter(all_not_null(*USER_ITEM_KEYS, "epoch_s"))
    sort_key = F.struct(*EVENT_TIME_ORDER)
    viewers = (
        valid_events.filter(is_view())
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.min(sort_key).alias("reached_at"))
    )
    cart_users = advance_funnel(
        viewers,
        filter_events(valid_events, "behavior", "cart"),
        USER_ITEM_KEYS,
        sort_key,
    )
    buyers = advance_funnel(
        cart_users, valid_events.filter(is_purchase()), USER_ITEM_KEYS, sort_key
    )
    stages = {"viewers": viewers, "carters": cart_users, "buyers": buyers}
    item_stages = union_all(
        [
            users.select("item_id", F.lit(name).alias("stage"))
            for name, users in stages.items()
        ]
    )
    funnel = item_stages.groupBy("item_id").agg(
        *(F.count_if(F.col("stage") == name).alias(name) for name in stages)
    )
    return funnel.withColumn("conversion", F.expr("buyers / viewers"))


def filter_cart_and_purchase_events(events: DataFrame) -> DataFrame:
    """Return cart and purchase events with a non-null user, item and event time."""
    valid_events = filter_events(
        events.filter(all_not_null(*USER_ITEM_KEYS, "epoch_s")),
        "behavior",
        "cart",
        "buy",
    )
    return valid_events.select("seq", *USER_ITEM_KEYS, "behavior", "epoch_s")


def abandoned_carts(events: DataFrame, within_s: int = CHECKOUT_WITHIN_S) -> DataFrame:
    """Return cart events with no purchase for the same user and item in ``[cart_s, cart_s + within_s)``."""
    steps = filter_cart_and_purchase_events(events).withColumn(
        "is_purchase", is_purchase().cast("int")
    )
    matched = with_next_match(
        steps,
        USER_ITEM_KEYS,
        "purchase",
        is_purchase(),
        order=("epoch_s", "is_purchase", "seq"),
    )
    timed_out = F.isnull("purchase") | (
        F.expr("purchase.epoch_s - epoch_s") >= within_s
    )
    return matched.filter(~is_purchase() & timed_out).selectExpr(
        "seq", *USER_ITEM_KEYS, "epoch_s AS cart_s"
    )


def session_fragments(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Pre-aggregate events by user and time bucket. A bucket spans at most ``gap_s``, so each row is in one session."""
    valid_events = events.filter(all_not_null("user_id", "epoch_s"))
    fragments = valid_events.groupBy(
        "user_id", floor_div("epoch_s", gap_s + 1).alias("period")
    ).agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("events"),
        F.count_if(is_view()).alias("page_views"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    return fragments.drop("period")


def merge_sessions(fragments: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Merge each user's session fragments, or existing sessions, that are at most ``gap_s`` apart."""
    aggregations = [
        F.sum(name).alias(name) for name in ("events", "page_views", "purchases")
    ]
    return merge_intervals(
        fragments, ["user_id"], "start_s", "end_s", gap_s, aggregations
    )


def visitor_sessions(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than ``gap_s`` seconds of inactivity."""
    return merge_sessions(session_fragments(events, gap_s), gap_s)
