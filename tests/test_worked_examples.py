"""Test queries on small synthetic datasets against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from clicktide.catalog import query_functions
from clicktide.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
)
from tests.support import to_multiset, submit_selected_checks, write_parquet

DAY_S = 86_400
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def shop(*events):
    """Build the behavior table's rows from (user, item, behavior, time) tuples."""
    return {
        BEHAVIOR.table: [
            (seq, user, item, 1, *rest)
            for seq, (user, item, *rest) in enumerate(events)
        ]
    }


def log(log_spec, *events):
    """Build a log table's rows from events given in arrival order."""
    return {
        log_spec.table: (
            list(events)
            if log_spec is MARKETING
            else [(seq, *event) for seq, event in enumerate(events)]
        )
    }


def requests(*events):
    """Build the access log's rows from (time, URL) tuples."""
    return log(
        ACCESS, *(("192.0.2.1", "-", epoch_s, "GET", url) for epoch_s, url in events)
    )


EXAMPLES = {
    "ad_purchase_attribution": (
        log(
            AD_CLICKS,
            (1, 10, "p", "c", 100),
            (1, 20, "p", "c", 100),
            (2, 10, "p", "c", 0),
        )
        | shop(
            (1, 5, "buy", 100),
            (1, 5, "buy", 3699),
            (1, 5, "buy", 99),
            (2, 5, "buy", 3600),
        ),
        [(10, 2, 0, 0), (20, 1, 2, 1)],
    ),
    "install_attribution": (
        log(
            MARKETING,
            *[
                (1, "CLICK", "b", 5),
                (1, "CLICK", "a", 5),
                (1, "INSTALL", "z", 5),
                (1, "INSTALL", "z", 9),
            ],
            *[
                (2, "CLICK", "a", 0),
                (2, "INSTALL", "a", 3_600_000),
                (3, "CLICK", "a", 0),
            ],
        ),
        [(1, 5, "a", 5), (2, 3_600_000, None, None)],
    ),
    "marketing_funnel": (
        log(
            MARKETING,
            *[
                (1, "CLICK", "a", 1),
                (1, "CLICK", "b", 2),
                (1, "DOWNLOAD", "b", 1),
                (1, "INSTALL", None, 3),
            ],
            *[
                (2, "DOWNLOAD", "a", 0),
                (2, "CLICK", "a", 1),
                (2, "INSTALL", "a", 2),
                (3, "INSTALL", "c", 0),
            ],
        ),
        [("a", 2, 1, 1, 0)],
    ),
    "purchase_funnel": (
        shop(
            *[(1, 5, "pv", 1), (1, 5, "cart", 1), (1, 5, "buy", 9)],
            *[(2, 5, "cart", 1), (2, 5, "pv", 1), (2, 5, "buy", 2), (3, 6, "buy", 0)],
        ),
        [(5, 2, 1, 1, 0.5)],
    ),
    "order_payment_exceptions": (
        log(
            ORDERS,
            *[
                (1, "create", "", 0),
                (1, "pay", "a", 899),
                (2, "create", "", 0),
                (2, "pay", "b", 900),
            ],
            *[
                (3, "pay", "b", 5),
                (4, "create", "", 5),
                (4, "pay", "c", 4),
                (4, "pay", "d", 6),
                (5, "create", "", 0),
            ],
        ),
        [
            (2, "paid_late"),
            (2, "shared_tx"),
            (3, "shared_tx"),
            (3, "pay_without_create"),
        ]
        + [(4, "pay_before_create"), (4, "paid_twice")],
    ),
    "order_state_upsert": (
        log(
            ORDERS,
            *[
                (1, "pay", "b", 20),
                (1, "cancel", "", 30),
                (1, "pay", "a", 10),
                (1, "create", "", 5),
                (2, None, "", 1),
            ],
        ),
        [(1, 5, 10, "a", "cancel", 30, 4), (2, None, None, None, None, 1, 1)],
    ),
    "url_count_corrections": (
        requests((1, "/a"), (11, "/b"), (2, "/a")),
        [(2, "/a", 5000, 2), (2, "/a", 10_000, 2)],
    ),
    "hot_pages_revisions": (
        requests((1, "/b"), (6, "/x.css"), (2, "/a")),
        [(5000, 1, "/b", 1, "/a", 1), (5000, 2, None, None, "/b", 1)],
    ),
    "login_success_after_streak": (
        log(
            LOGINS,
            *[
                (1, "home", "success", 0),
                *((1, "x", "fail", s) for s in (1, 50, 52, 54)),
                (1, "x", "success", 500),
            ],
            *[*((2, "x", "fail", s) for s in (0, 1, 5)), (2, "x", "success", 6)],
        ),
        [(5, 1, "x", 500, 4, True)],
    ),
    "login_spraying_addresses": (
        log(
            LOGINS,
            *((user, "x", "fail", 0) for user in (1, 1, 2, 3, 4)),
            *[(5, "x", "fail", 3599), (6, "x", "success", 9), (5, "y", "fail", 0)],
        ),
        [("x", 3_600_000, 5, 6, 1)],
    ),
    "leaderboard_stays": (
        shop((1, 9, "pv", 0), (1, 9, "pv", 0), (1, 5, "pv", 300), (1, 9, "pv", 7200)),
        [
            (9, 300_000, 3_600_000, 12, 1, 2),
            (5, 600_000, 3_900_000, 12, 1, 1),
            (9, 7_500_000, 10_800_000, 12, 1, 1),
        ],
    ),
    "rising_items": (
        shop(
            (1, 5, "pv", 0),
            (1, 6, "pv", 0),
            (1, 5, "pv", 3600),
            *[(1, 6, "pv", 3600)] * 3,
        ),
        [
            (3_600_000, 1, 5, 1, 0, 1),
            (3_600_000, 2, 6, 1, 0, 1),
            (7_200_000, 1, 6, 3, 1, 2),
        ],
    ),
    "visitor_retention": (
        shop(
            (1, 5, "pv", 0),
            (2, 5, "pv", 57_599),
            (2, 5, "pv", 57_600),
            (3, 5, "pv", DAY_S),
            (1, 5, "buy", DAY_S),
        ),
        [
            (FIRST_DAY, 0, 2, 2, 1.0),
            (FIRST_DAY, 1, 1, 2, 0.5),
            (SECOND_DAY, 0, 1, 1, 1.0),
        ],
    ),
    "abandoned_carts": (
        shop(
            (1, 5, "cart", 0),
            (1, 5, "cart", 1),
            (1, 5, "buy", 900),
            (2, 5, "buy", 9),
            (2, 5, "cart", 10),
        ),
        [(0, 1, 5, 0), (4, 2, 5, 10)],
    ),
    "items_bought_together": (
        shop(
            *(
                (user, int(item), "buy", None)
                for user, items in enumerate(["567", "566", "5", "8"])
                for item in items
            )
        ),
        [
            (5, 1, 6, 2, 2 / 3, 4 / 3),
            (5, 2, 7, 1, 1 / 3, 4 / 3),
            (6, 1, 5, 2, 1.0, 4 / 3),
            (6, 2, 7, 1, 0.5, 2.0),
        ]
        + [(7, 1, 5, 1, 1.0, 4 / 3), (7, 2, 6, 1, 1.0, 2.0)],
    ),
    "text_files_job": (
        shop(
            *[(1, 5, " pv", 0)] * 2,
            (2, 5, None, 1),
            (3, 5, "a,b", 1),
            (None, 5, "pv", 1),
            (4, 5, "pv", -1),
        ),
        [*[(1, 5, 1, " pv", 0)] * 2, (2, 5, 1, "", 1)],
    ),
}
SCHEMAS = {
    log_spec.table: log_spec.schema
    for log_spec in (ACCESS, AD_CLICKS, BEHAVIOR, LOGINS, MARKETING, ORDERS)
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    queries = query_functions()

    def run_example(name):
        for table, rows in EXAMPLES[name][0].items():
            write_parquet(data_dir / name / f"{table}.parquet", SCHEMAS[table], rows)
        return to_multiset(queries[name](spark, str(data_dir / name)))

    return submit_selected_checks(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name][1])
