"""Queries for shopping sessions, carts and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import baskets, shopping
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.replay import replay
from clicktide.streaming.shopping import AbandonedCartsJob, VisitorSessionsJob

_VALID_EVENTS = (
    "SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL"
)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel (view, add to cart, purchase) for each item."""
    return shopping.purchase_funnel(BEHAVIOR.read(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH viewed AS (
        SELECT *, bool_or(behavior = 'pv') OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, seq) AS seen
        FROM ({_VALID_EVENTS}) WHERE item_id IS NOT NULL
    ), carted AS (
        SELECT *, bool_or(behavior = 'cart') OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, seq) AS held
        FROM viewed WHERE seen
    )
    SELECT item_id, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (held) AS carters,
           count(DISTINCT user_id) FILTER (held AND behavior = 'buy') AS buyers, buyers / viewers AS conversion
    FROM carted GROUP BY item_id
"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events, starting a new session after more than 30 minutes of inactivity."""
    return replay(VisitorSessionsJob, spark, BEHAVIOR.feed(data_dir)).result()


VISITOR_SESSIONS_SQL = f"""
    SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS events,
           count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases
    FROM (SELECT *, count(*) FILTER (idle_s > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit
          FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS idle_s
                FROM ({_VALID_EVENTS})))
    GROUP BY user_id, visit
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed add-to-cart events with no matching purchase within 15 minutes."""
    return replay(AbandonedCartsJob, spark, BEHAVIOR.feed(data_dir)).result()


ABANDONED_CARTS_SQL = f"""
    SELECT seq, user_id, item_id, epoch_s AS cart_s FROM ({_VALID_EVENTS}) c
    WHERE behavior = 'cart' AND item_id IS NOT NULL AND NOT EXISTS (
        FROM behavior_events b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                                 AND b.epoch_s - c.epoch_s BETWEEN 0 AND 899)
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top five co-purchased items by shared buyers, with confidence and lift."""
    return baskets.items_bought_together(BEHAVIOR.read(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = """
    WITH bought AS (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers FROM behavior_events
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
    )
    SELECT a.item_id, row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS row_num,
           b.item_id AS partner_id, count(*) AS shared_buyers, count(*) / a.buyers AS confidence,
           count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY a.item_id, a.buyers, b.item_id, b.buyers QUALIFY row_num <= 5
"""
