"""Parse text lines into typed events and encode events as lines.

Lines are split on every separator. Quotes are treated as literals, whitespace is preserved and extra fields are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import any_of
from clicktide.functions.time import with_event_time

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
_TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# dd/MM/yyyy:HH:mm:ss, zero-padded, with a numeric month.
_LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:" + _TIME_OF_DAY_PATTERN + r"\z"
)


class FieldKind(Enum):
    """The type of a field, which determines how it is parsed."""

    TEXT = "string"
    INT = "int"
    BIGINT = "bigint"
    EPOCH_SECONDS = "epoch seconds"
    LOG_TIME = "log time"


# Patterns for common values of each kind that are known to be valid without range or calendar checks.
_FAST_PATH_PATTERNS = {
    FieldKind.INT: "[0-9]{1,9}",
    FieldKind.BIGINT: "[0-9]{1,18}",
    FieldKind.EPOCH_SECONDS: "[0-9]{1,10}",
    FieldKind.LOG_TIME: f"(0[1-9]|1[0-9]|2[0-8])/(0[1-9]|1[0-2])/[12][0-9]{{3}}:{_TIME_OF_DAY_PATTERN}",
}


@dataclass(frozen=True)
class LineLayout:
    """The position and kind of each field in a delimited line. The time field is named ``epoch_s``."""

    separator: str
    fields: Mapping[str, tuple[int, FieldKind]]

    @property
    def width(self) -> int:
        """The minimum number of fields in a valid line."""
        return max(position for position, _ in self.fields.values()) + 1

    def named(self, *kinds: FieldKind) -> list[str]:
        """Return the names of all fields of the given kinds."""
        return [name for name, (_, kind) in self.fields.items() if kind in kinds]


def build_csv_layout(**kinds: FieldKind) -> LineLayout:
    """Build a layout of consecutive comma-separated fields."""
    return LineLayout(
        ",",
        {name: (position, kind) for position, (name, kind) in enumerate(kinds.items())},
    )


def parse_lines(
    lines: DataFrame, layout: LineLayout, time_zone: str = "UTC"
) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame, adding the layout's fields and ``reason``.

    ``reason`` is null for valid lines; otherwise it is the first failed check: ``empty``, ``short``, ``bad_id`` or
    ``bad_time``. ``LOG_TIME`` fields are interpreted in ``time_zone``.
    """
    tokens = F.col("_tokens")
    fields = {
        name: _parse_field(F.get(tokens, position), kind, time_zone)
        for name, (position, kind) in layout.fields.items()
    }
    reason = (
        F.when(F.expr("line IS NULL OR line = ''"), "empty")
        .when(F.size(tokens) < layout.width, "short")
        .when(
            any_of(map(F.isnull, layout.named(FieldKind.INT, FieldKind.BIGINT))),
            "bad_id",
        )
        .when(F.isnull("epoch_s"), "bad_time")
    )
    parsed_df = lines.withColumn(
        "_tokens", F.split("line", re.escape(layout.separator))
    ).withColumns(fields)
    # Generate the column with explode to block predicate pushdown, which would split each line once per field.
    return parsed_df.withColumn("reason", F.explode(F.array(reason))).drop("_tokens")


def filter_reject_candidates(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Filter out lines that a single regex proves valid, so finding rejects is much cheaper than a full parse."""
    separator = re.escape(layout.separator)
    kinds = dict(layout.fields.values())
    patterns = (
        _FAST_PATH_PATTERNS.get(kinds.get(position), f"[^{separator}]*")
        for position in range(layout.width)
    )
    return lines.filter(
        F.isnull("line")
        | ~F.col("line").rlike(rf"\A{separator.join(patterns)}({separator}|\z)")
    )


def get_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid events from the output of :func:`parse_lines`."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``seq``, the raw ``line`` and ``reason`` for each rejected line."""
    return parsed_df.filter("reason IS NOT NULL").select("seq", "line", "reason")


def fail_on_rejects(parsed_df: DataFrame) -> DataFrame:
    """Make any action on the result fail on the first invalid line, reporting the line and its rejection reason."""
    error = F.raise_error(F.format_string("Bad line (%s): %s", "reason", "line"))
    return parsed_df.filter(F.when(F.isnull("reason"), True).otherwise(error))


def with_timestamp(events: DataFrame) -> DataFrame:
    """Replace ``epoch_s`` with the timestamp column ``ts``, preserving column order."""
    return with_event_time(events).select(
        *("ts" if name == "epoch_s" else name for name in events.columns)
    )


def ingest(
    lines: DataFrame, layout: LineLayout, strict: bool = False, time_zone: str = "UTC"
) -> DataFrame:
    """Parse a batch or stream of lines into typed events. Invalid lines are dropped, or fail the job if ``strict``."""
    parsed_df = parse_lines(lines, layout, time_zone)
    return with_timestamp(
        get_valid_events(fail_on_rejects(parsed_df) if strict else parsed_df)
    )


def encode_line(layout: LineLayout) -> Column:
    """Serialize an event as a line using a layout from :func:`build_csv_layout`. Nulls become empty fields."""
    return F.concat_ws(
        layout.separator,
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in layout.fields),
    )


def can_encode(layout: LineLayout) -> Column:
    """Check that no text field contains the separator or a line break, which an unquoted format cannot represent."""
    text = F.concat_ws("", *layout.named(FieldKind.TEXT))
    return ~any_of(
        text.contains(character) for character in (layout.separator, "\r", "\n")
    )


def _parse_field(text: Column, kind: FieldKind, time_zone: str) -> Column:
    """Parse ``text`` as ``kind``, returning null if invalid. A cast alone would accept padding and decimals."""
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.EPOCH_SECONDS:
        return F.when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("bigint"))
    if kind is FieldKind.LOG_TIME:
        day, month, year, hour, minute, second = (
            F.substring(text, start, length).try_cast("int")
            for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
        )
        timestamp = F.try_make_timestamp_ltz(
            year, month, day, hour, minute, second, F.lit(time_zone)
        )
        return F.when(text.rlike(_LOG_TIME_PATTERN), F.unix_seconds(timestamp))
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind.value))
