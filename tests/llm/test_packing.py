"""Tests that sequence packing places every token exactly once and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from clicktide.llm.packing_plan import plan_bins
from clicktide.llm.tokenizing import resolve_vocabulary_path
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_multiset, create_dataframe

HISTOGRAMS = st.dictionaries(
    st.integers(1, 50), st.integers(1, 30) | st.integers(1, 10**11)
)


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 30), st.floats(0, 0.5))
def test_plan_assigns_every_item_once_within_capacity(histogram, groups, small_share):
    assigned_counts = Counter()
    for run in plan_bins(histogram, 50, groups, small_share):
        assert (
            run.bins > 0
            and 0
            <= run.free
            == 50 - sum(length * count for length, count in run.contents)
            < 50
        )
        for length, count in run.contents:
            assigned_counts[length] += count * run.bins
    assert assigned_counts == histogram


def test_bin_configurations_outperform_greedy_packing():
    # Best-fit decreasing needs 11 bins for every 9 that these lengths fill exactly.
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        sum(run.bins for run in plan_bins(histogram, 1000, groups=5, small_share=0.2))
        == 9000
    )


def test_query_chunks_match_reference_and_pack_near_optimally(
    spark, corpus, texts, library_tokenizer
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*library_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packing_layout(spark, corpus).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert count_gapless_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_edge_case_texts_round_trip_through_packed_sequences(spark, library_tokenizer):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, " the" * 63, " the" * 64])
    )
    chunks_df = tokenize_and_chunk(
        docs_df,
        resolve_vocabulary_path(queries.TOKENIZER_FILE),
        end_id=50_256,
        capacity=64,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_chunks(chunks_df, 64)).collect():
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = np.frombuffer(
                sequence.token_ids, "<u4", chunk.length, 4 * chunk.offset
            )
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        ids = np.concatenate(
            [chunks_by_doc[doc_id][i] for i in range(len(chunks_by_doc[doc_id]))]
        ).tolist()
        assert ids == [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            50_256,
        ]
        assert len(chunks_by_doc[doc_id]) == math.ceil(len(ids) / 64)


def test_duplicate_rows_get_distinct_positions_regardless_of_partitioning(spark):
    rows = [(length, 0) for length in (6, 4, 3, None, 0)] * 30
    chunks_df = with_conflicting_columns(
        create_dataframe(spark, "length int, offset int", rows)
    )
    packed_rows = pack_chunks(chunks_df, 10).collect()
    assert to_multiset(packed_rows) == to_multiset(
        pack_chunks(chunks_df.repartition(3), 10)
    ) and {row.rank for row in packed_rows} == {"mine"}
    assert count_gapless_sequences([row for row in packed_rows if row.length], 10) == 40
    assert [row.sequence_id for row in packed_rows if not row.length] == [None] * 60


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(queries.document_chunks(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(create_dataframe(spark, "length int", [(11,)]), 10)
