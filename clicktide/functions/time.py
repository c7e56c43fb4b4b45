"""Event-time arithmetic. Times are integer epoch seconds, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
# Maximum value of a log line's ten-digit epoch timestamp.
LAST_SECOND = 9_999_999_999

# The shop's business day rolls over at midnight UTC+8.
SHOP_ZONE = "+08:00"

_TO_TIMESTAMP = {"s": F.timestamp_seconds, "ms": F.timestamp_millis}


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round toward negative infinity, so that pre-epoch times fall in the correct bucket."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def local_seconds(epoch_s: Column | str, time_zone: str) -> Column:
    """Convert epoch seconds to wall-clock seconds since 1970-01-01 00:00 in ``time_zone``."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_s), time_zone))


def local_day(epoch_s: Column | str = "epoch_s", time_zone: str = SHOP_ZONE) -> Column:
    """Convert epoch seconds to the calendar date in ``time_zone``."""
    return F.date_from_unix_date(
        floor_div(local_seconds(epoch_s, time_zone), DAY_S).cast("int")
    )


def day_end_ms(day: Column | str, time_zone: str = SHOP_ZONE) -> Column:
    """Return the exclusive end of a calendar date in ``time_zone``, in epoch milliseconds."""
    next_midnight = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * DAY_S)
    return F.unix_millis(F.to_utc_timestamp(next_midnight, time_zone))


def format_local_time(epoch_s: Column | str, time_zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``.

    Avoids ``date_format``, which uses the session time zone and would shift times that fall in its DST gaps.
    """
    epoch_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", local_seconds(epoch_s, time_zone), epoch_ntz).cast(
        "string"
    )


def with_event_time(
    events: DataFrame, column: str = "epoch_s", unit: str = "s"
) -> DataFrame:
    """Add the timestamp ``ts`` from a column of epoch seconds (``s``) or milliseconds (``ms``)."""
    if unit not in _TO_TIMESTAMP:
        raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")
    return events.withColumn("ts", _TO_TIMESTAMP[unit](column))
