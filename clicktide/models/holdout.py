"""Time-based holdout split that reserves the last days of a log for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import DAY_S


def holdout_start_s(events: DataFrame, n_days: int) -> int:
    """Return the UTC midnight, in epoch seconds, that starts the events' last ``n_days`` calendar days.

    The latest day may be partial.
    """
    latest_s = events.agg(F.zeroifnull(F.max("epoch_s"))).first()[0]
    return (latest_s // DAY_S + 1 - n_days) * DAY_S
