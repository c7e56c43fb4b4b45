"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The bin-packing plan is computed once for the whole corpus from its length histogram, which has at most ``capacity``
rows. Each chunk is then assigned a slot by its rank among chunks of the same length, so packing efficiency does not
depend on the number of executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    limit_buffers,
    cache_per_worker,
    iter_task_blocks,
    sanitize_text,
)
from clicktide.llm.packing_plan import SlotRange, plan_bins, assign_slots
from clicktide.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BLOCK_BYTES,
    load_encoder_factory,
)
from clicktide.session import materialize

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_CHUNKS_PER_STRIPE = 100_000
_MIN_STRIPES = 256


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``token_ids`` (little-endian 32-bit integers).
    Only a document's first chunk can be partial. A null or empty text yields just the end token. Every row is treated
    as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_buffers(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, load_encoder_factory(tokenizer_file)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for block in iter_task_blocks(batches, TOKENIZER_BLOCK_BYTES):
            data, offsets = flatten_bytes(encoder(block["text"]))
            ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, end_id)
            doc_lengths = np.diff(offsets) // ID_TYPE.itemsize + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(block)), n_chunks)
            chunk_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            token_ids = unflatten_bytes(
                ids, np.append(0, np.cumsum(length)) * ID_TYPE.itemsize
            ).cast(pa.binary())
            columns = [
                block["doc_id"].take(doc_index),
                chunk_index.astype(np.int32),
                end - length,
                length,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, n_groups: int = 384
) -> DataFrame:
    """Add a 0-based ``sequence_id`` and ``offset``, packing chunks contiguously into as few sequences as can be found.

    ``chunks`` must have a ``length`` from 1 to ``capacity``; rows with a null or zero length are kept but unassigned.
    Duplicate rows each get their own slot, and the result does not depend on partitioning. Existing columns with the
    same names are overwritten. See :func:`clicktide.llm.packing_plan.plan_bins` for the algorithm and the group count.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    rows = materialized.select(
        F.struct("*").alias("row"),
        F.zeroifnull("length").cast("bigint").alias("length"),
    )
    histogram = dict(
        rows.filter("length != 0")
        .groupBy("length")
        .count()
        .orderBy("length")
        .take(capacity + 1)
    )
    slots = np.array(
        list(assign_slots(plan_bins(histogram, capacity, n_groups))), np.int64
    ).reshape(-1, len(SlotRange._fields))
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(slots.T), list(SlotRange._fields))
    )

    n_stripes = max(
        _MIN_STRIPES, max(histogram.values(), default=0) // _CHUNKS_PER_STRIPE
    )
    join_condition = F.expr(
        "ranked.length = plan.length AND rank BETWEEN first_rank AND last_rank"
    )
    # The plan is safe to broadcast: it has only a few bin ranges per length, regardless of the number of chunks.
    assigned = (
        _rank_within_length(rows, n_stripes)
        .alias("ranked")
        .join(F.broadcast(plan.alias("plan")), join_condition, "left")
    )
    return assigned.selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) DIV each AS sequence_id",
        "offset + (rank - first_rank) % each * plan.length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``token_ids`` and boundaries in ``pieces``."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, length, doc_id, piece, token_ids))) AS parts"
    )
    return (
        packed_chunks.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids)) AS token_ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _rank_within_length(df: DataFrame, n_stripes: int) -> DataFrame:
    """Assign each row a 0-based rank among rows of the same length.

    To avoid skew on frequent lengths, rows are sorted within hash stripes and only the stripe counts are combined.
    """
    striped = df.withColumn("order", F.xxhash64("row")).withColumn(
        "stripe", F.pmod("order", F.lit(n_stripes))
    )
    stripe_counts = striped.groupBy("length", "stripe").count()
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    rank_in_stripe = (
        F.row_number().over(Window.partitionBy("length", "stripe").orderBy("order")) - 1
    )
    stripe_offsets = stripe_counts.select(
        "length", "stripe", rows_before.alias("before")
    )
    ranked = striped.withColumn("within", rank_in_stripe).join(
        stripe_offsets, ["length", "stripe"]
    )
    return ranked.selectExpr("row", "length", "before + within AS rank")
