"""Queries for order payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import orders
from clicktide.plans.sql_parts import HOUR_END_MS, PARSED_ORDERS, build_valid_events_sql
from clicktide.sources.logs import ORDERS
from clicktide.streaming.orders import OrderPayTimeoutJob, OrderStateJob
from clicktide.streaming.replay import replay

_VALID_EVENTS = (
    "SELECT * FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL"
)


def _build_order_payments_sql(events_sql: str) -> str:
    return f"""
        SELECT c.seq, c.order_id, c.epoch_s, p.seq AS pay_seq, p.epoch_s AS pay_s, p.tx_id
        FROM (FROM ({events_sql}) WHERE event_type = 'create') c
        LEFT JOIN (FROM ({events_sql}) WHERE event_type = 'pay') p
          ON p.order_id = c.order_id AND [p.epoch_s, p.seq] > [c.epoch_s, c.seq] AND p.epoch_s - c.epoch_s < 900
        QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.epoch_s, p.seq) = 1
    """


def _build_pay_status_sql(events_sql: str) -> str:
    return f"""
        SELECT seq, order_id, epoch_s AS create_s, if(pay_seq IS NULL, 'timeout', 'paid') AS result_state, pay_s, tx_id
        FROM ({_build_order_payments_sql(events_sql)})
    """


def orders_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored order creation event to its first payment within 15 minutes."""
    return orders.orders_paid(ORDERS.read(spark, data_dir))


ORDERS_PAID_SQL = f"""
    SELECT seq AS create_seq, order_id, epoch_s AS create_s, pay_seq, pay_s, tx_id
    FROM ({_build_order_payments_sql(_VALID_EVENTS)}) WHERE pay_seq IS NOT NULL
"""


def order_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored order creation event as paid within 15 minutes or timed out."""
    return orders.order_pay_status(ORDERS.read(spark, data_dir))


ORDER_PAY_STATUS_SQL = _build_pay_status_sql(_VALID_EVENTS)


def order_pay_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order feed and label each order creation event as paid or timed out."""
    return replay(OrderPayTimeoutJob, spark, ORDERS.lines_feed(data_dir)).result()


ORDER_PAY_TIMEOUT_JOB_SQL = _build_pay_status_sql(build_valid_events_sql(PARSED_ORDERS))


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-time payments, timeouts and mean payment latency by order creation hour."""
    return orders.payment_summary(ORDERS.read(spark, data_dir))


ORDER_PAYMENT_SUMMARY_SQL = f"""
    SELECT {HOUR_END_MS} AS window_end_ms, count(*) AS creates, count(pay_seq) AS paid, creates - paid AS timeouts,
           timeouts / creates AS timeout_rate, avg(pay_s - epoch_s) AS mean_wait_s
    FROM ({_build_order_payments_sql(_VALID_EVENTS)}) GROUP BY window_end_ms
"""


def order_payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment reconciliation exceptions, one row per order and issue."""
    return orders.payment_exceptions(ORDERS.read(spark, data_dir))


ORDER_PAYMENT_EXCEPTIONS_SQL = f"""
    WITH transactions AS (SELECT DISTINCT order_id, tx_id FROM ({_VALID_EVENTS}) WHERE event_type = 'pay' AND tx_id != ''),
         paid AS (SELECT order_id, min(epoch_s) FILTER (event_type = 'pay') AS pay_s,
                         min(epoch_s) FILTER (event_type = 'create') AS create_s
                  FROM ({_VALID_EVENTS}) GROUP BY order_id HAVING pay_s IS NOT NULL)
    SELECT order_id, 'pay_without_create' AS issue FROM paid WHERE create_s IS NULL
    UNION SELECT order_id, 'pay_before_create' FROM paid WHERE pay_s < create_s
    UNION SELECT order_id, 'paid_late' FROM paid WHERE pay_s >= create_s + 900
    UNION SELECT order_id, 'paid_twice' FROM transactions GROUP BY order_id HAVING count(*) > 1
    UNION SELECT order_id, 'shared_tx' FROM transactions QUALIFY count(*) OVER (PARTITION BY tx_id) > 1
"""


def payment_wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the latency from order creation to payment."""
    return orders.payment_latency_quantiles(ORDERS.read(spark, data_dir))


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order events in three batches and return the current-state table."""
    return replay(OrderStateJob, spark, ORDERS.feed(data_dir), deliveries=3).result()


ORDER_STATE_UPSERT_SQL = f"""
    SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS create_s,
           min(epoch_s) FILTER (event_type = 'pay') AS pay_s,
           first(tx_id ORDER BY epoch_s, seq) FILTER (event_type = 'pay') AS tx_id,
           last(event_type ORDER BY epoch_s, seq) AS last_event_type, max(epoch_s) AS last_event_s, count(*) AS events
    FROM ({_VALID_EVENTS}) GROUP BY order_id
"""
