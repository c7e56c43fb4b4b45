"""Running a streaming job over stored history, at once or in several deliveries with a restart after each."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_of
from clicktide.session import new_scratch_path
from clicktide.sources.feeds import TableFeed
from clicktide.streaming.job import StreamJob

# Session setting that overrides the number of deliveries, to rehearse how a job behaves on a live feed.
DELIVERIES_CONFIG_KEY = "spark.clicktide.replay.deliveries"

Job = TypeVar("Job", bound=StreamJob)


def replay(
    job_type: type[Job],
    spark: SparkSession,
    feed: TableFeed,
    deliveries: int = 1,
    **options: object,
) -> Job:
    """Run a job to the end of a stored table, with its output in the shared folder, and return the finished job.

    One delivery reads the table in place. Several copy it, slice by slice in arrival order, to a folder that the job
    watches. Further ``TableFeed`` values among the job's ``options`` are delivered in step with ``feed``.
    """
    deliveries = int(spark.conf.get(DELIVERIES_CONFIG_KEY, str(deliveries)))
    output = new_scratch_path(spark, job_type.__name__)
    arguments = {"feed": feed, **options}
    if deliveries == 1:
        return job_type(spark, output=output, **arguments).finish()

    tables = {
        name: value for name, value in arguments.items() if isinstance(value, TableFeed)
    }
    inboxes = {
        name: TableFeed(new_scratch_path(spark, "inbox"), table.schema)
        for name, table in tables.items()
    }
    slices = {
        name: split_by_arrival_order(table.read(spark), deliveries)
        for name, table in tables.items()
    }

    def deliver() -> Job:
        for name, inbox in inboxes.items():
            next(slices[name]).write.mode("append").parquet(inbox.path)
        return job_type(spark, output=output, **{**arguments, **inboxes})

    for _ in range(deliveries - 1):
        deliver().run()
    return deliver().finish()


def split_by_arrival_order(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split rows into ``count`` slices of about equal size, by ``seq`` or, for a log without it, by a hash."""
    position = F.col("seq") if "seq" in rows.columns else F.xxhash64(*rows.columns)
    quantiles = F.percentile_approx(
        position, [number / count for number in range(1, count)]
    )
    borders = rows.agg(quantiles).first()[0] or [0] * (count - 1)
    for low, high in pairwise([None, *borders, None]):
        above = [] if low is None else [position > low]
        below = [] if high is None else [position <= high]
        yield rows.filter(all_of([*above, *below]))
