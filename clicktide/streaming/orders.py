"""Streaming jobs for payment timeout detection and order state tracking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.orders import (
    PAY_WITHIN_S,
    filter_create_and_pay_events,
    order_pay_status,
    order_states,
)
from clicktide.sources.logs import ORDERS
from clicktide.streaming.detection import DetectorJob
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import UpsertTable


@dataclass
class OrderPayTimeoutJob(DetectorJob):
    """Label each created order as ``paid`` if it is paid within ``within_s``, or as ``timeout`` otherwise."""

    within_s: int = PAY_WITHIN_S

    log = ORDERS
    keys = ("order_id",)
    event_schema = ORDERS.schema
    result_schema = "seq bigint, order_id bigint, create_s bigint, result_state string, pay_s bigint, tx_id string"

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_create_and_pay_events(events)

    def detect(self, events: DataFrame) -> DataFrame:
        return order_pay_status(events, self.within_s)

    def decided_s(self) -> Column:
        return F.coalesce("pay_s", F.col("create_s") + self.within_s)


@dataclass
class OrderStateJob(MicroBatchJob):
    """Maintain the current state of each order in ``orders``, merging events regardless of arrival order.

    An order can be updated indefinitely, so the output table also serves as the job's state. Each batch upserts only
    the orders it contains.
    """

    log = ORDERS
    rereads_events = True

    def declare_tables(self) -> None:
        schema = (
            "order_id bigint, create_s bigint, pay_s bigint, tx_id string, "
            "last_event_type string, last_event_s bigint, events bigint, pay_seq bigint, last_seq bigint"
        )
        self.orders = UpsertTable(self.spark, self.path("orders"), schema, ["order_id"])

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.orders.append(
            order_states(
                events, self.orders.before(batch_id, events.select("order_id"))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.orders.read().drop("pay_seq", "last_seq")
