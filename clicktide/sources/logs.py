"""Schemas, text layouts and table locations for the shop's event logs.

``seq`` is a row's sequence number in its log, increasing in arrival order. ``epoch_s`` and ``epoch_ms`` are event times.
All columns except ``seq`` are nullable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.feeds import LINES_SCHEMA, TableFeed
from clicktide.sources.lines import FieldKind, LineLayout, build_csv_layout

_TEXT = FieldKind.TEXT
_INT = FieldKind.INT
_BIGINT = FieldKind.BIGINT
_EPOCH = FieldKind.EPOCH_SECONDS


@dataclass(frozen=True)
class EventLog:
    """A log of one event type, stored as a typed table and, for most logs, also as raw lines."""

    table: str
    schema: str
    lines_table: str | None = None
    layout: LineLayout | None = None

    def feed(self, data_dir: str) -> TableFeed:
        """Return a feed for the typed table."""
        return TableFeed(table_path(data_dir, self.table), self.schema)

    def lines_feed(self, data_dir: str) -> TableFeed:
        """Return a feed for the table of raw lines."""
        return TableFeed(table_path(data_dir, self.lines_table), LINES_SCHEMA)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the typed table as a batch DataFrame."""
        return self.feed(data_dir).read(spark)


BEHAVIOR = EventLog(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
    "behavior_lines",
    build_csv_layout(
        user_id=_BIGINT,
        item_id=_BIGINT,
        category_id=_INT,
        behavior=_TEXT,
        epoch_s=_EPOCH,
    ),
)
ACCESS = EventLog(
    "access_events",
    "seq bigint, ip string, ident string, epoch_s bigint, http_method string, url string",
    "access_lines",
    LineLayout(
        " ",
        {
            "ip": (0, _TEXT),
            "ident": (1, _TEXT),
            "epoch_s": (3, FieldKind.LOG_TIME),
            "http_method": (5, _TEXT),
            "url": (6, _TEXT),
        },
    ),
)
AD_CLICKS = EventLog(
    "ad_click_events",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "ad_click_lines",
    build_csv_layout(
        user_id=_BIGINT, ad_id=_BIGINT, province=_TEXT, city=_TEXT, epoch_s=_EPOCH
    ),
)
LOGINS = EventLog(
    "login_events",
    "seq bigint, user_id bigint, ip string, login_state string, epoch_s bigint",
    "login_lines",
    build_csv_layout(user_id=_BIGINT, ip=_TEXT, login_state=_TEXT, epoch_s=_EPOCH),
)
ORDERS = EventLog(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
    "order_log_lines",
    build_csv_layout(order_id=_BIGINT, event_type=_TEXT, tx_id=_TEXT, epoch_s=_EPOCH),
)
MARKETING = EventLog(
    "marketing_events",
    "user_id bigint, behavior string, channel string, epoch_ms bigint",
)

SEQUENCED_LOGS = (BEHAVIOR, ACCESS, AD_CLICKS, LOGINS, ORDERS)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual fraud labels for ad clickers, one per user. A null ``is_fraud`` means undecided."""
    return spark.read.schema("user_id bigint, is_fraud boolean").parquet(
        table_path(data_dir, "ad_user_reviews")
    )
