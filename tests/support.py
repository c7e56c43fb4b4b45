"""Helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.operators import ordered


def submit_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run a check for the ``name`` parameter of every selected test that uses the requesting fixture.

    Query planning dominates Spark's runtime on small inputs, so the checks run concurrently in a thread pool.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


def force_hot_key_path(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat any key with a few rows as a hot key, so that small inputs exercise the skew-handling code path."""
    monkeypatch.setattr(ordered, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(ordered, "_SAMPLES_PER_SLICE", 3)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark executed, or would execute, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_first_aggregate_input_rows(df: DataFrame) -> int:
    """Count the input rows of the first aggregate on the plan's leftmost branch. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes[-1].children().nonEmpty():
        nodes.append(nodes[-1].children().head())
    first_agg_depth = max(
        depth
        for depth, node in enumerate(nodes)
        if node.nodeName().endswith("Aggregate")
    )
    row_metrics = (
        node.metrics().get("numOutputRows") for node in nodes[first_agg_depth + 1 :]
    )
    return next(metric.get().value() for metric in row_metrics if metric.isDefined())


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return conn


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query, and return its row count."""
    actual = actual_df.toArrow()
    tz_naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in actual.schema
    ]
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", actual.cast(pa.schema(tz_naive_fields)))
        conn.execute(f"CREATE TABLE expected AS {sql}")

        def get_schema(table: str) -> list[tuple[str, str]]:
            return conn.execute(
                f"SELECT column_name, column_type FROM (DESCRIBE {table})"
            ).fetchall()

        def sample_row_diff(left: str, right: str) -> list[tuple]:
            projection = ", ".join(
                f"round({name}, 9)" if dtype == "DOUBLE" else name
                for name, dtype in get_schema(left)
            )
            diff_sql = f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right}"
            return conn.execute(f"{diff_sql} ORDER BY ALL LIMIT 5").fetchall()

        assert get_schema("actual") == get_schema("expected")
        unexpected = sample_row_diff("actual", "expected")
        missing = sample_row_diff("expected", "actual")
        assert (
            not unexpected and not missing
        ), f"unexpected {unexpected}, missing {missing}"
    return actual.num_rows


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is populated on exit with per-task shuffle read row counts for each stage in the block."""
    sc = spark.sparkContext._jsc.sc()
    stage_row_counts = []
    first_job_id = sc.dagScheduler().nextJobId()
    yield stage_row_counts
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks = sc.statusStore().taskList(stage_id, 0, 1000)
        task_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        stage_row_counts.append(
            [
                m.get().shuffleReadMetrics().recordsRead()
                for m in task_metrics
                if m.isDefined()
            ]
        )
