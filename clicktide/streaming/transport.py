"""Jobs that move events between topics, text files and typed tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clicktide.functions.predicates import all_not_null
from clicktide.sources.feeds import LINES_SCHEMA, KafkaTopic
from clicktide.sources.lines import (
    can_encode,
    encode_line,
    fail_on_rejects,
    parse_lines,
    with_timestamp,
)
from clicktide.sources.logs import BEHAVIOR, EventLog
from clicktide.streaming.job import MicroBatchJob, StreamJob
from clicktide.streaming.tables import BatchTable, append_all

_BEHAVIOR_PAYLOAD_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


@dataclass
class IngestJob(MicroBatchJob):
    """Ingest the raw lines of a ``log`` into the typed ``events`` table. Reruns process only new files.

    Malformed lines go to ``rejected``; in ``strict`` mode they fail the job before their batch is committed.
    ``time_zone`` is the time zone of access log timestamps.
    """

    log: EventLog = field()
    strict: bool = field(default=False, compare=False)
    time_zone: str = "UTC"

    formats = ("text", "lines")

    def declare_tables(self) -> None:
        schema = self.log.schema.replace("epoch_s bigint", "ts timestamp")
        self.events = BatchTable(self.spark, self.path("events"), schema)

    def parse(self, lines: DataFrame) -> DataFrame:
        parsed = parse_lines(lines, self.log.layout, self.time_zone)
        return fail_on_rejects(parsed) if self.strict else parsed

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.events.append(with_timestamp(events), batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


@dataclass
class PublishBehaviorJob(MicroBatchJob):
    """Publish behavior events as unkeyed comma-separated messages. Unserializable events go to ``unencodable``.

    Delivery to the Kafka ``destination`` is at-least-once. Without a destination, messages are written exactly once
    to the ``messages`` text directory, which a ``TextFeed`` can read in place of the topic.
    """

    destination: KafkaTopic | None = field(default=None, compare=False)

    log = BEHAVIOR
    formats = ("events", "text", "lines")

    def declare_tables(self) -> None:
        self.messages = BatchTable(
            self.spark, self.path("messages"), "message string", file_format="text"
        )
        self.unencodable = BatchTable(
            self.spark, self.path("unencodable"), self.log.schema
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        is_encodable = can_encode(self.log.layout)
        messages = events.filter(is_encodable).select(
            encode_line(self.log.layout).alias("message")
        )
        outputs = {self.unencodable: events.filter(~is_encodable)}
        if self.destination:
            self.destination.publish(messages)
        else:
            outputs[self.messages] = messages
        append_all(outputs, batch_id)

    def result(self) -> DataFrame:
        return self.messages.read()


@dataclass
class LandMessagesJob(StreamJob):
    """Append a topic's raw messages to ``messages``, deduplicating redeliveries no matter how late they arrive."""

    formats = ("lines", "text")

    def declare_tables(self) -> None:
        self.messages = BatchTable(
            self.spark, self.path("messages"), LINES_SCHEMA, extent="seq"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "main": self.feed.stream(self.spark).writeStream.foreachBatch(self.land)
        }

    def land(self, lines: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's messages, deduplicated on ``seq``. Idempotent."""
        with self.numbered(
            lines.withColumnRenamed("record_id", "seq"), batch_id
        ) as messages:
            self.messages.append_unseen(messages, batch_id, ["seq"])

    def result(self) -> DataFrame:
        return self.messages.read()


@dataclass
class DedupeEventsJob(MicroBatchJob):
    """Deduplicate timestamped behavior events into ``events``, no matter how late a producer resends them."""

    log = BEHAVIOR

    def declare_tables(self) -> None:
        schema = "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"
        self.events = BatchTable(
            self.spark, self.path("events"), schema, extent="epoch_s"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(all_not_null("epoch_s")).select(*_BEHAVIOR_PAYLOAD_COLUMNS)

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.events.append_unseen(events, batch_id, _BEHAVIOR_PAYLOAD_COLUMNS)

    def result(self) -> DataFrame:
        return self.events.read()
