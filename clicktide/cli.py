"""Command-line interface: one subcommand per streaming job, ``query`` for built-in queries, ``sql`` for ad hoc SQL."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.catalog import JOBS, query_functions
from clicktide.plans.dashboards import adhoc_event_sql
from clicktide.session import build_session
from clicktide.sources.feeds import LINES_SCHEMA, Feed, KafkaTopic, TableFeed, TextFeed
from clicktide.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, EventLog
from clicktide.sources.sinks import write_results
from clicktide.streaming.file_drop import export_and_ingest
from clicktide.streaming.job import StreamJob
from clicktide.streaming.options import OPTION_DESCRIPTIONS

_KAFKA_SCHEME = "kafka://"
_TOPIC_ADDRESS = f"{_KAFKA_SCHEME}HOST:PORT/TOPIC[?OPTION=VALUE]"
_LOGS = {
    "behavior": BEHAVIOR,
    "access": ACCESS,
    "ad-clicks": AD_CLICKS,
    "logins": LOGINS,
    "orders": ORDERS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the Spark session configured by ``spark-submit`` or the environment."""
    arguments = build_parser().parse_args(argv)
    arguments.run(build_session(f"clicktide {arguments.command}"), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Each job's options are derived from its dataclass fields."""
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Event analytics for an online shop."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    queries = query_functions()
    query_help = "\n".join(
        f"  {name}: {_docstring_summary(function)}"
        for name, function in sorted(queries.items())
    )
    query = commands.add_parser(
        "query",
        help="Run a ready-made query over a data folder.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=sorted(queries), metavar="NAME")
    query.add_argument(
        "--store",
        help="for a query that keeps a table or a model: the folder to keep it in",
    )
    query.set_defaults(run=_run_query)

    sql = commands.add_parser(
        "sql", help="Run your own SQL over the logs of a data folder."
    )
    sql.add_argument(
        "statement",
        help="Spark SQL over the views timed_<table>, which have the event time ts",
    )
    sql.add_argument(
        "--streaming",
        action="store_true",
        help="read the logs as streams and keep running",
    )
    sql.add_argument(
        "--watermark-s",
        type=int,
        help="how long a streaming window waits for late events",
    )
    sql.set_defaults(run=_run_sql)

    for command in (query, sql):
        command.add_argument(
            "--data", required=True, help="folder with a <table>.parquet for each log"
        )
        command.add_argument(
            "--output",
            help="new folder for the result; without it the rows are printed",
        )
        command.add_argument(
            "--preview",
            type=int,
            metavar="ROWS",
            help="print only so many rows, as a table",
        )
        command.add_argument("--output-format", default="parquet")
        command.add_argument("--label", help="value of a leading label column")

    export = commands.add_parser(
        "export-and-ingest",
        help="Export behavior events as text files, and ingest those.",
    )
    export.add_argument(
        "--input",
        required=True,
        type=_behavior_table_feed,
        help="typed behavior events",
    )
    export.add_argument(
        "--folder", required=True, help="the watched folder for the text files"
    )
    export.add_argument(
        "--output", required=True, help="folder for the typed table; reuse it to resume"
    )
    export.add_argument(
        "--deliveries",
        type=int,
        default=1,
        help="in how many parts the files are delivered",
    )
    export.set_defaults(run=_run_export)

    for name, job_type in JOBS.items():
        description = inspect.getdoc(job_type).replace("``", "'")
        _add_job_options(
            commands.add_parser(
                name, help=_docstring_summary(job_type), description=description
            ),
            job_type,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job_type: type[StreamJob]
) -> None:
    parser.add_argument("--input", required=True, help=f"a folder, or {_TOPIC_ADDRESS}")
    parser.add_argument(
        "--format",
        choices=job_type.formats,
        default=job_type.formats[0],
        help="what the folder holds: text files, Parquet lines (seq, line) or Parquet events (default: %(default)s)",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for tables, state and checkpoints; reuse it to resume",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    parser.add_argument(
        "--console",
        action="store_true",
        help="also print each output's rows under its name",
    )
    parser.add_argument(
        "--preview",
        type=int,
        metavar="ROWS",
        help="print only so many rows of each batch",
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--every-s",
        type=int,
        help="keep running with this trigger interval instead of catching up once",
    )
    mode.add_argument(
        "--finish",
        action="store_true",
        help="the input is complete: close all windows and patterns",
    )
    converters = {
        "int": int,
        "str": str,
        "KafkaTopic": _parse_topic,
        "EventLog": _get_event_log,
        "Feed": _behavior_table_feed,
    }
    for option in job_type.options():
        flag = f"--{option.name.replace('_', '-')}"
        type_name = option.type.removesuffix(" | None")
        help_text = OPTION_DESCRIPTIONS[option.name]
        if type_name == "bool":
            parser.add_argument(flag, action="store_true", help=help_text)
        elif option.default in (dataclasses.MISSING, None):
            parser.add_argument(
                flag,
                type=converters[type_name],
                required=option.default is not None,
                help=help_text,
            )
        else:
            help_text += " (default: %(default)s)"
            parser.add_argument(
                flag, type=converters[type_name], default=option.default, help=help_text
            )
    parser.set_defaults(run=_run_job)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_type = JOBS[arguments.command]
    options = {
        option.name: getattr(arguments, option.name) for option in job_type.options()
    }
    options |= {
        "console": arguments.console or arguments.preview is not None,
        "preview": arguments.preview,
    }
    job = job_type(spark, _build_feed(arguments, job_type), arguments.output, **options)
    last_batch_id = max(job.rejected.batch_ids(), default=-1)
    if arguments.finish:
        job.finish()
    else:
        job.run(arguments.every_s)
    new_reject_count = (
        job.rejected.entries().filter(F.col("batch") > last_batch_id).count()
    )
    print(
        f"Caught up with {arguments.input}; {new_reject_count} lines went to {job.rejected.path}."
    )
    for folder in job.superseded_folders():
        print(f"No longer needed: {folder}")


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    export_and_ingest(
        arguments.input.read(spark),
        arguments.folder,
        arguments.output,
        [0] * arguments.deliveries,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = query_functions()[arguments.name]
    if arguments.store and "store" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} keeps no table or model, so it takes no --store"
        )
    options = {"store": arguments.store} if arguments.store else {}
    _write_results(query(spark, arguments.data, **options), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    results = adhoc_event_sql(
        spark,
        arguments.data,
        arguments.statement,
        arguments.streaming,
        arguments.watermark_s,
    )
    _write_results(results, arguments)


def _write_results(results: DataFrame, arguments: argparse.Namespace) -> None:
    stream_query = write_results(
        results,
        arguments.output,
        arguments.label,
        arguments.output_format,
        arguments.preview,
    )
    if stream_query:
        stream_query.awaitTermination()


def _build_feed(arguments: argparse.Namespace, job_type: type[StreamJob]) -> Feed:
    if arguments.input.startswith(_KAFKA_SCHEME):
        return _parse_topic(arguments.input)
    if arguments.format == "text":
        return TextFeed(arguments.input, arguments.files_per_batch)
    schema = LINES_SCHEMA if arguments.format == "lines" else job_type.log.schema
    return TableFeed(arguments.input, schema, arguments.files_per_batch)


def _parse_topic(address: str) -> KafkaTopic:
    parts = urlsplit(address)
    if not (
        address.startswith(_KAFKA_SCHEME) and parts.netloc and parts.path.strip("/")
    ):
        raise argparse.ArgumentTypeError(f"expected {_TOPIC_ADDRESS}, not {address!r}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def _get_event_log(name: str) -> EventLog:
    if name not in _LOGS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_LOGS)}")
    return _LOGS[name]


def _behavior_table_feed(path: str) -> TableFeed:
    return TableFeed(path, BEHAVIOR.schema)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "'")
