"""Generators for small random logs covering the edge cases that the schemas allow.

All accounts, addresses and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from clicktide.sources.feeds import LINES_SCHEMA
from clicktide.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    SEQUENCED_LOGS,
)
from tests.support import write_parquet

_VERDICTS_SCHEMA = "user_id bigint, is_fraud boolean"
_USER_IDS = [7] * 6 + [0, 1, 2, 3, 149, -5, 2**63 - 1, -(2**63), 2**40]
_URLS = ["/"] * 4 + [
    "/a",
    "/b",
    "",
    "/é",
    "/\U0001f600",
    "/～",
    "/a.css",
    "/a.CSS",
    "/a.js?v=1",
    "/v?f=a.png",
]
_IP_ADDRESSES = [f"192.0.2.{host}" for host in (1, 1, 1, 2, 3, 4, 5, 6)] + [""]
_LINE_CORRUPTIONS: list[Callable[[str], str | None]] = [
    lambda line: None,
    lambda line: "",
    lambda line: line[: len(line) // 2],
    lambda line: f" {line}",
    lambda line: f"{line}\n",
    lambda line: f"+{line}",
    lambda line: f"{'0' * 25}{line}",
    lambda line: f"{'9' * 19}{line}",
    lambda line: f"٣{line}",
    lambda line: f"{line},extra more",
    lambda line: f"{line}00000000",
    lambda line: line.replace(",", ".0,", 1),
    lambda line: line.replace("01/01/", "30/02/"),
    lambda line: line.replace("01/01/", "1/01/"),
    lambda line: line.replace(":00:", ":24:", 1),
]


def write_edge_case_logs(data_dir: Path, seed: int = 0) -> str:
    """Write edge-case data for every log table to ``data_dir`` and return its path."""
    rng = random.Random(seed)

    def make_rows(
        size: int,
        start_s: int,
        steps_s: Sequence[int],
        lags_s: Sequence[int],
        *columns: Sequence,
    ) -> list[tuple]:
        """Generate rows of ``seq``, a random value per column and a timestamp.

        The clock advances by a random step for each row, and the row's timestamp trails it by a random lag.
        """
        rows, seq, now_s = [], -500, start_s
        for _ in range(size):
            seq = seq + rng.choice([1, 1, 2, 1000, 2**33])
            now_s = now_s + rng.choice(steps_s)
            values = [
                *(rng.choice(column) for column in columns),
                now_s - rng.choice(lags_s),
            ]
            rows.append(
                (seq, *(None if rng.random() < 0.03 else value for value in values))
            )
            if rng.random() < 0.05:
                seq += 1
                rows.append((seq, *rng.choice(rows)[1:]))
        rng.shuffle(rows)
        return rows

    def make_behavior_rows(start_s: int) -> list[tuple]:
        behaviors = ["pv"] * 8 + [
            "cart",
            "cart",
            "buy",
            "buy",
            "fav",
            "PV",
            "pv ",
            "",
            "a,b",
            "a\rb",
        ]
        steps_s = [0] * 20 + [1, 1, 299, 300, 899, 900, 1800, 1801, 9000]
        lags_s = [0] * 12 + [1, 300, 3600, 50_000]
        return make_rows(
            900,
            start_s,
            steps_s,
            lags_s,
            _USER_IDS,
            [1, 1, 1, 2, 3, 4, 5, 6, -7, 2**35],
            [10, 10, 20, -30],
            behaviors,
        )

    def make_access_rows(start_s: int) -> list[tuple]:
        lags_s = [0] * 8 + [1, 2, 6, 59, 61, 300, 655, 660, 661, 665, 900]
        rows = make_rows(
            400,
            start_s,
            [0, 0, 1, 2, 5, 30],
            lags_s,
            _IP_ADDRESSES,
            ["-"],
            ["GET"] * 6 + ["POST", "get"],
            _URLS,
        )
        return [
            (seq, ip, ident, epoch_s, method, url)
            for seq, ip, ident, method, url, epoch_s in rows
        ]

    def make_click_rows(start_s: int) -> list[tuple]:
        users = [7] * 20 + _USER_IDS
        ads = [1] * 9 + [2, 3, 4]
        provinces = ["north", "North", "north ", "", "岚"]
        return make_rows(
            900,
            start_s,
            [0, 0, 1, 300],
            [0] * 8 + [5, 9000],
            users,
            ads,
            provinces,
            ["c"],
        )

    def make_login_rows(start_s: int) -> list[tuple]:
        statuses = ["fail"] * 12 + ["success", "success", "FAIL", ""]
        return make_rows(
            900,
            start_s,
            [0, 0, 0, 0, 1, 1, 3],
            [0] * 8 + [1, 2, 3, 4, 150, 400],
            _USER_IDS,
            _IP_ADDRESSES,
            statuses,
        )

    def make_order_rows(start_s: int) -> list[tuple]:
        event_types = ["create"] * 4 + ["pay"] * 3 + ["modify", "PAY"]
        tx_ids = ["", "", *(f"t{n}" for n in range(300))]
        order_ids = [1] * 60 + list(range(-3, 120))
        return make_rows(
            500,
            start_s,
            [0] * 8 + [1, 899, 900],
            [0] * 8 + [1, 900, 30_000],
            order_ids,
            event_types,
            tx_ids,
        )

    def format_csv_line(*values: object) -> str:
        return ",".join("" if value is None else str(value) for value in values)

    def format_access_line(
        ip: str, ident: str, epoch_s: int | None, method: str, url: str
    ) -> str:
        return f"{ip} {ident} - {datetime.fromtimestamp(epoch_s or 0, UTC):%d/%m/%Y:%H:%M:%S} +0800 {method} {url}"

    generators = zip(
        (BEHAVIOR, ACCESS, AD_CLICKS, LOGINS, ORDERS),
        (
            make_behavior_rows,
            make_access_rows,
            make_click_rows,
            make_login_rows,
            make_order_rows,
        ),
        strict=True,
    )
    for event_log, generate in generators:
        write_parquet(
            data_dir / f"{event_log.table}.parquet", event_log.schema, generate(-200)
        )
        format_line = format_access_line if event_log is ACCESS else format_csv_line
        lines = [(seq, format_line(*values)) for seq, *values in generate(1000)]
        lines = [
            (seq, rng.choice(_LINE_CORRUPTIONS)(line) if rng.random() < 0.1 else line)
            for seq, line in lines
        ]
        redelivered = rng.sample(lines, 30) if event_log is BEHAVIOR else []
        write_parquet(
            data_dir / f"{event_log.lines_table}.parquet",
            LINES_SCHEMA,
            lines + redelivered,
        )

    funnel_stages = ["CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"]
    steps_ms = [0, 0, 0, 1, 4999, 60_000]
    lags_ms = [0] * 5 + [3_599_999, 3_600_000]
    marketing_rows = make_rows(
        300,
        -5000,
        steps_ms,
        lags_ms,
        range(-20, 20),
        funnel_stages,
        ["a", "B", "a ", "total", "短"],
    )
    write_parquet(
        data_dir / f"{MARKETING.table}.parquet",
        MARKETING.schema,
        [row[1:] for row in marketing_rows],
    )
    write_parquet(
        data_dir / "ad_user_reviews.parquet",
        _VERDICTS_SCHEMA,
        [(7, True), (1, False), (2, None), (99, False)],
    )
    return str(data_dir)


def write_empty_logs(data_dir: Path) -> str:
    """Write every log table to ``data_dir`` with no rows and return its path."""
    for event_log in (*SEQUENCED_LOGS, MARKETING):
        write_parquet(data_dir / f"{event_log.table}.parquet", event_log.schema, [])
    for event_log in SEQUENCED_LOGS:
        write_parquet(data_dir / f"{event_log.lines_table}.parquet", LINES_SCHEMA, [])
    write_parquet(data_dir / "ad_user_reviews.parquet", _VERDICTS_SCHEMA, [])
    return str(data_dir)
