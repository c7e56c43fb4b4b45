"""Tests for the event-time clock that controls when results are published, using synthetic batches."""

from __future__ import annotations

import pytest

from clicktide.streaming.clocks import ConfirmedClock
from tests.support import create_dataframe

FAR_FUTURE_S = 9_000_000_000
DAY_S = 86_400


@pytest.mark.parametrize(
    ("batches", "expected"),
    [
        pytest.param([[], [None], [5, 6]], [None, None, 6], id="no time yet"),
        pytest.param(
            [[*range(100), FAR_FUTURE_S, FAR_FUTURE_S + 1], [100]],
            [99, 100],
            id="wrong lines that agree",
        ),
        pytest.param(
            [[*range(50), FAR_FUTURE_S], [*range(50, 100), FAR_FUTURE_S + 1]],
            [49, 99],
            id="a wrong clock that ticks",
        ),
        pytest.param(
            [[*range(2000), *range(FAR_FUTURE_S, FAR_FUTURE_S + 70 * DAY_S, DAY_S)]],
            [1999],
            id="many wrong clocks",
        ),
        pytest.param(
            [range(0, 30 * DAY_S, 1800)], [30 * DAY_S - 1800], id="a long backlog"
        ),
        pytest.param(
            [[DAY_S, DAY_S + 1], [*range(100), DAY_S + 2]],
            [DAY_S + 1, DAY_S + 2],
            id="mostly late rows",
        ),
        pytest.param(
            [[*range(100), DAY_S], [DAY_S + 1, DAY_S + 2]],
            [99, DAY_S + 2],
            id="a real pause",
        ),
        pytest.param(
            [[-9, -8], [10**12, 10**12 + 1]],
            [-8, 10**12 + 1],
            id="times beyond ten digits",
        ),
    ],
)
def test_clock_advances_with_event_time_and_ignores_outliers(
    spark, tmp_path, batches, expected
):
    clock = ConfirmedClock(spark, str(tmp_path))
    batch_dfs = (
        create_dataframe(spark, "epoch_s bigint", [(epoch_s,) for epoch_s in batch])
        for batch in batches
    )
    assert [
        clock.advance(batch_df, batch_id) for batch_id, batch_df in enumerate(batch_dfs)
    ] == expected
