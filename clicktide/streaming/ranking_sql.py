"""Streaming job that runs a user-defined SQL ranking query over the behavior feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktide.functions.predicates import any_of, all_not_null
from clicktide.functions.time import with_event_time
from clicktide.operators.changelog import retract_changelog
from clicktide.sources.logs import BEHAVIOR
from clicktide.sources.views import register_events
from clicktide.streaming.extents import Extent
from clicktide.streaming.job import StreamJob
from clicktide.streaming.tables import BatchTable, ChangelogTable

_WINDOW_COLUMN = "window_end_ms"
_EVENT_SCHEMA = (
    "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"
)


@dataclass
class RankingSqlJob(StreamJob):
    """Maintain the result of a SQL ranking ``statement`` over all timestamped events in the ``changes`` changelog.

    The statement reads ``view``, which exposes the log's fields and the event time ``ts``. It may use any grouping
    keys, measures and time windows, but must rank within each window and return the window end as ``window_end_ms``.
    If ``longest_window_s`` gives an upper bound on the window length, each micro-batch recomputes only the affected
    windows. Otherwise, each micro-batch reruns the statement over the full history.
    """

    statement: str
    view: str = "behavior_stream"
    longest_window_s: int | None = None

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.history = BatchTable(
            self.spark, self.path("_state/events"), _EVENT_SCHEMA, extent="epoch_s"
        )
        columns = self._answer(self.history.overlapping([], before=0)).dtypes
        if (_WINDOW_COLUMN, "bigint") not in columns or not all(
            name.isidentifier() for name, _ in columns
        ):
            raise ValueError(
                f"The statement must name all its columns, and return {_WINDOW_COLUMN} as a bigint."
            )
        self.changes = ChangelogTable(
            self.spark,
            self.path("changes"),
            ", ".join(map(" ".join, columns)),
            _WINDOW_COLUMN,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        events, writers = self.typed_stream()
        register_events(events, self.view, list(self.log.layout.fields))
        return {
            "main": self.spark.table(self.view).writeStream.foreachBatch(self.process),
            **writers,
        }

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch's changes to the query result, with retractions first. Idempotent."""
        self.history.append(events.filter(all_not_null("epoch_s")), batch_id)
        if self.longest_window_s is None or not self.history.has_rows_before(batch_id):
            previous_result = self.changes.read()
            new_result = self._answer(self.history.read())
        else:
            time_ranges = self.history.extents_of(batch_id)
            window_end_ranges = [
                Extent(start_s * 1000 + 1, (end_s + self.longest_window_s) * 1000)
                for start_s, end_s in time_ranges
            ]
            context_events = self.history.overlapping(
                time_ranges, batch_id + 1, reach=self.longest_window_s
            )
            previous_result = self.changes.overlapping(window_end_ranges, batch_id)
            new_result = self._answer(context_events).filter(
                any_of(
                    F.col(_WINDOW_COLUMN).between(*extent)
                    for extent in window_end_ranges
                )
            )
        changes = retract_changelog(previous_result, new_result.distinct())
        self.changes.append(
            changes.sortWithinPartitions("is_add", _WINDOW_COLUMN), batch_id
        )

    def changelog(self) -> DataFrame:
        """Return all additions and retractions in the order they should be applied."""
        return self.changes.entries().orderBy("batch", "is_add", _WINDOW_COLUMN)

    def result(self) -> DataFrame:
        return self.changes.read()

    def _answer(self, events: DataFrame) -> DataFrame:
        # Spark does not support ranking on streams, so shadow the streaming view with a CTE over static data.
        statement = (
            self.statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        )
        query = f"WITH `{self.view}` AS (SELECT * FROM {{events}}) SELECT * FROM (\n{statement}\n)"
        return self.spark.sql(query, events=with_event_time(events))
