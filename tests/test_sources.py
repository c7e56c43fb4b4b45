"""Tests for parsing, encoding, feeds, views and sinks. The malformed lines are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from clicktide import reports
from clicktide.plans.dashboards import ADHOC_EVENT_SQL_SQL, adhoc_event_sql
from clicktide.sources.feeds import (
    LINES_SCHEMA,
    KafkaTopic,
    TextFeed,
    decode_records,
    assign_record_seq,
)
from clicktide.sources.lines import (
    can_encode,
    filter_reject_candidates,
    encode_line,
    ingest,
    parse_lines,
    get_rejected_lines,
    get_valid_events,
)
from clicktide.sources.logs import ACCESS, BEHAVIOR, LOGINS, ORDERS, SEQUENCED_LOGS
from clicktide.sources.sinks import write_results
from tests.support import to_multiset, create_dataframe, query


def lines(spark, *texts):
    return create_dataframe(spark, LINES_SCHEMA, enumerate(texts))


def test_reject_reasons_for_comma_delimited_lines(spark):
    reasons = {
        "+7,-007,2147483647,,0,extra": None,
        '1,2,3,"pv",9999999999': None,
        None: "empty",
        "": "empty",
        "x,2,3,pv": "short",
        "1,2,2147483648,pv,0": "bad_id",
        "9223372036854775808,2,3,pv,0": "bad_id",
        " 1,2,3,pv,x": "bad_id",
        "1.0,2,3,pv,0": "bad_id",
        "１,2,3,pv,0": "bad_id",
        "1,2,3,pv,": "bad_time",
        "1,2,3,pv,+5": "bad_time",
        "1,2,3,pv,5\n": "bad_time",
        "1,2,3,pv,17000000000": "bad_time",
    }
    assert (
        dict(
            parse_lines(lines(spark, *reasons), BEHAVIOR.layout)
            .select("line", "reason")
            .collect()
        )
        == reasons
    )


def test_access_timestamps_are_parsed_strictly(spark):
    times = {
        "29/02/2024:23:59:59": 1_709_251_199,
        "31/12/1969:23:59:59": -1,
        "29/02/2025:00:00:00": None,
        "1/03/2025:00:00:00": None,
        "01/Mar/2025:00:00:00": None,
        "01/13/2025:00:00:00": None,
        "01/03/2025:24:00:00": None,
        "01/03/2025:00:00:60": None,
        "01/03/2025:00:00:00Z": None,
    }
    parsed = parse_lines(
        lines(spark, *(f"{time} - - {time} +0800 GET /" for time in times)),
        ACCESS.layout,
    )
    assert dict(parsed.select("ip", "epoch_s").collect()) == times


def test_access_timestamps_use_configured_time_zone(spark):
    requests = ingest(
        lines(spark, "a - - 01/01/1970:08:00:07 +0000 GET /"),
        ACCESS.layout,
        time_zone="Asia/Shanghai",
    )
    assert requests.select(F.unix_seconds("ts")).first()[0] == 7


@pytest.mark.parametrize("log", SEQUENCED_LOGS, ids=lambda log: log.lines_table)
def test_reject_candidates_include_all_invalid_and_few_valid_lines(
    spark, awkward_logs, shop_logs, log
):
    feed = (
        log.lines_feed(awkward_logs)
        .read(spark)
        .union(log.lines_feed(shop_logs).read(spark))
    )
    candidates = filter_reject_candidates(feed, log.layout)
    assert to_multiset(
        get_rejected_lines(parse_lines(candidates, log.layout))
    ) == to_multiset(get_rejected_lines(parse_lines(feed, log.layout)))
    assert candidates.count() < feed.count() / 4


def test_strict_ingestion_raises_only_on_invalid_line(spark):
    assert (
        ingest(lines(spark, "5,create,,9"), ORDERS.layout, strict=True).first().tx_id
        == ""
    )
    with pytest.raises(SparkRuntimeException, match=r"Bad line \(short\): 5,pay"):
        ingest(
            lines(spark, "5,create,,9", "5,pay"), ORDERS.layout, strict=True
        ).collect()


def test_encode_parse_round_trip(spark):
    encodable = [
        (1, -(2**63), 2**63 - 1, -3, ' "pv" 岚', 0),
        (2, 1, 2, 3, "", 9_999_999_999),
    ]
    events = create_dataframe(
        spark,
        BEHAVIOR.schema,
        [*encodable, (3, 1, 1, 1, "a,b", 0), (4, 1, 1, 1, "a\nb", 0)],
    )
    messages = events.filter(can_encode(BEHAVIOR.layout)).select(
        "seq", encode_line(BEHAVIOR.layout).alias("line")
    )
    assert to_multiset(
        get_valid_events(parse_lines(messages, BEHAVIOR.layout))
    ) == to_multiset(encodable)


def test_text_lines_are_numbered_in_arrival_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    texts = [f"line {number}" if number % 7 else "" for number in range(300)]
    for index, name in enumerate(["z.log", "a.log", "m.log"]):
        (tmp_path / name).write_text(
            "".join(f"{text}\n" for text in texts[index * 100 : index * 100 + 100])
        )
        os.utime(tmp_path / name, (1000 + index, 1000 + index))
    assert to_multiset(TextFeed(str(tmp_path)).read(spark)) == to_multiset(
        enumerate(texts)
    )


def test_kafka_records_are_deduplicated_by_id_and_sequenced_in_order(spark):
    rows = [
        (0, 900, 1, b"a"),
        (1, 5, 2, "岚".encode()),
        (0, 901, 3, None),
        (0, 902, 3, b"z"),
        (0, 900, 1, b"a"),
    ]
    records = create_dataframe(
        spark, "partition int, offset bigint, second int, value binary", rows
    )
    decoded = decode_records(
        records.withColumn("timestamp", F.timestamp_seconds("second"))
    )
    assert to_multiset(
        assign_record_seq(decoded.dropDuplicates(["record_id"]), 10)
    ) == to_multiset(enumerate(["a", "岚", None, "z"], 10))


def test_kafka_topic_options():
    topic = KafkaTopic("broker.example:9092", "behavior", {"startingOffsets": "latest"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "behavior",
        "startingOffsets": "latest",
    }
    assert topic.writer_options()["topic"] == "behavior"


def test_results_are_labelled_and_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "result")
    write_results(spark.range(2), path, label="agg")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_results(spark.range(5), path)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(
        [("agg", 0), ("agg", 1)]
    )


def test_streaming_sql_emits_only_closed_windows(spark, shop_logs, tmp_path):
    stream = adhoc_event_sql(spark, shop_logs, streaming=True, watermark_s=0)
    streaming_query = write_results(stream, str(tmp_path))
    streaming_query.processAllAvailable()
    streaming_query.stop()

    # Spark's global watermark is the minimum across all input logs.
    hourly_rows = query(shop_logs, ADHOC_EVENT_SQL_SQL)
    first_open_window = min(
        max(row[2] for row in hourly_rows if row[0] == feed)
        for feed in {row[0] for row in hourly_rows}
    )
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        row for row in hourly_rows if row[2] < first_open_window
    )


def test_quarantine_accounts_for_every_line(spark, tmp_path):
    feeds = {
        "logins": (lines(spark, "1,a,fail,5", "oops", "oops"), LOGINS.layout),
        "orders": (lines(spark, "1,create,,5"), ORDERS.layout),
    }
    rejected_lines, counts = reports.quarantine(feeds, str(tmp_path))
    assert to_multiset(rejected_lines) == to_multiset(
        [("logins", 1, "oops", "short"), ("logins", 2, "oops", "short")]
    )
    assert to_multiset(counts) == to_multiset([("logins", 1, 2), ("orders", 1, 0)])


def test_traffic_summary_rerun_overwrites_existing_hours(spark, tmp_path):
    views = [(1, 1, 1, 1, "pv", 0), (2, 1, 1, 1, "pv", 3600), (3, 2, 1, 1, "pv", 5)]
    reports.refresh_traffic_summary(
        create_dataframe(spark, BEHAVIOR.schema, views[:2]), str(tmp_path)
    )
    summary = reports.refresh_traffic_summary(
        create_dataframe(spark, BEHAVIOR.schema, views), str(tmp_path)
    )
    assert to_multiset(summary) == to_multiset(
        [(3_600_000, 2, 2, 2, 0, 1.0), (7_200_000, 1, 1, 0, 0, 1.0)]
    )
