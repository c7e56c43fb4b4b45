"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from clicktide.catalog import JOBS
from clicktide.cli import build_parser
from clicktide.sources.feeds import KafkaTopic
from tests.support import to_multiset


def run(spark, *argv):
    args = build_parser().parse_args(list(map(str, argv)))
    args.run(spark, args)


@pytest.mark.parametrize("command", ["query", "sql", *JOBS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_job_reads_parameters_and_output_paths_from_options(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "clicks.csv").write_text(
        "1,2,north,a,57599\n1,2,south,b,57600\n"
    )
    path_args = [
        "--input",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--blacklist-output",
        tmp_path / "warnings",
    ]
    run(
        spark,
        "ad-clicks-by-province",
        *path_args,
        "--cap",
        1,
        "--time-zone",
        "UTC",
        "--slide-s",
        3600,
        "--finish",
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/counts").drop("batch")
    ) == to_multiset([("north", 57_600_000, 1)])
    assert (
        spark.read.parquet(f"{tmp_path}/warnings").first().warning == "click over1times"
    )


def test_query_writes_requested_output_format(spark, awkward_logs, tmp_path):
    run(
        spark,
        "query",
        "page_views",
        "--data",
        awkward_logs,
        "--output",
        tmp_path / "out",
        "--output-format",
        "json",
    )
    assert set(spark.read.json(f"{tmp_path}/out").columns) == {"window_end_ms", "cnt"}


def test_query_persists_table_to_store(spark, awkward_logs, tmp_path):
    for _ in range(2):
        run(
            spark,
            "query",
            "hourly_traffic_summary",
            "--data",
            awkward_logs,
            "--store",
            tmp_path,
        )
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select("batch").distinct()
    ) == to_multiset([(0,), (1,)])
    with pytest.raises(SystemExit, match="takes no --store"):
        run(spark, "query", "page_views", "--data", awkward_logs, "--store", tmp_path)


def test_custom_sql_prints_all_rows_unless_preview_is_set(spark, awkward_logs, capsys):
    statement = "SELECT max(login_state) FROM timed_login_events"
    run(
        spark,
        "sql",
        statement,
        "--data",
        awkward_logs,
        "--label",
        "mine",
        "--preview",
        5,
    )
    assert "|mine |success" in capsys.readouterr().out
    run(spark, "sql", "SELECT * FROM range(30)", "--data", awkward_logs)
    assert capsys.readouterr().out.split() == [
        f'{{"id":{row_id}}}' for row_id in range(30)
    ]


def test_job_prefixes_console_output_with_labels(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "clicks.csv").write_text(
        "1,2,north,a,10\n1,2,south,b,11\nbad\nworse\n"
    )
    path_args = ["--input", tmp_path / "in", "--output", tmp_path / "out"]
    run(
        spark,
        "ad-clicks-by-province",
        *path_args,
        "--cap",
        1,
        "--slide-s",
        3600,
        "--console",
        "--preview",
        1,
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert (
        'counts> {"province":"north","window_end_ms":3600000,"cnt":1}' in stdout_lines
    )
    assert "rejected> ... and 1 more" in stdout_lines
    assert {line.partition("> ")[0] for line in stdout_lines if "> " in line} == {
        "counts",
        "blacklist",
        "rejected",
    }


def test_export_accounts_for_all_events_and_is_idempotent(
    spark, awkward_logs, tmp_path
):
    events_path = f"{awkward_logs}/behavior_events.parquet"
    path_args = [
        "--input",
        events_path,
        "--folder",
        tmp_path / "files",
        "--output",
        tmp_path,
    ]
    for _ in range(2):
        run(spark, "export-and-ingest", *path_args, "--deliveries", 2)
    counts = [
        spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in ("events", "rejected", "unwritten")
    ]
    assert sum(counts) == spark.read.parquet(events_path).count()


def test_parses_and_validates_kafka_topic_urls():
    command = ["publish-behavior", "--input", "in", "--output", "out", "--destination"]
    args = build_parser().parse_args([*command, "kafka://a:1,b:2/views?kafka.acks=all"])
    assert args.destination == KafkaTopic("a:1,b:2", "views", {"kafka.acks": "all"})
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args([*command, "a:1"])
