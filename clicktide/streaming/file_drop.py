"""Export stored behavior events as text files and ingest them from a watched directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clicktide.sources.feeds import TextFeed
from clicktide.sources.files import SharedPath
from clicktide.sources.lines import can_encode, encode_line
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.tables import StagedTable, append_all
from clicktide.streaming.transport import IngestJob


def export_and_ingest(
    events: DataFrame, landing_dir: str, output: str, ages_s: Sequence[int] = (0,)
) -> IngestJob:
    """Write the events as text files to ``landing_dir``, and stream them into the typed table ``output/events``.

    One batch is exported per entry in ``ages_s``, with its files backdated by that many seconds to simulate a restored
    backlog. Ingestion stops after each batch. Events that cannot be encoded as text go to ``output/unwritten`` and
    lines that fail to parse go to ``output/rejected``, so the three tables account for every input row. Idempotent:
    a retry with the same arguments completes an interrupted run without adding duplicates.

    The input is scanned once for all batches, and a second time only if some events cannot be encoded.
    """
    if not ages_s:
        raise ValueError("There must be at least one delivery.")
    spark = events.sparkSession
    is_encodable = can_encode(BEHAVIOR.layout)
    exported = StagedTable(spark, landing_dir, "line string", file_format="text")
    unwritten = StagedTable(spark, f"{output}/unwritten", BEHAVIOR.schema)
    pending_ids = [
        batch_id
        for batch_id in range(len(ages_s))
        if not (exported.has_batch(batch_id) and unwritten.has_batch(batch_id))
    ]
    pending_events = events.withColumn(
        "batch", F.expr(f"pmod(xxhash64(seq), {len(ages_s)})")
    ).filter(F.col("batch").isin(pending_ids))

    observation = Observation()
    observed = pending_events.observe(
        observation, F.count_if(~is_encodable).alias("unwritten")
    )
    with exported.stage(
        observed.filter(is_encodable).withColumn("line", encode_line(BEHAVIOR.layout))
    ) as staged_lines:
        unencodable = (
            pending_events.filter(~is_encodable)
            if observation.get["unwritten"]
            else pending_events.limit(0)
        )
        with unwritten.stage(unencodable) as staged_unencodable:
            for batch_id, age_s in enumerate(ages_s):
                append_all(
                    {exported: staged_lines, unwritten: staged_unencodable}, batch_id
                )
                if age_s:
                    SharedPath(spark, f"{landing_dir}/batch={batch_id}").date_back(
                        age_s
                    )
                # An interrupted batch must be replaced before the directory is read, or its lines would load twice.
                if batch_id in pending_ids or batch_id == len(ages_s) - 1:
                    ingest_job = IngestJob(
                        spark, TextFeed(landing_dir), output, BEHAVIOR
                    ).run()
    return ingest_job
