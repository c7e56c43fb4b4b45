"""Edge case tests for each business rule, using small synthetic inputs."""

from __future__ import annotations

from datetime import date
from functools import reduce

import pytest

from clicktide.analytics import ads, items, logins, orders, pages, shopping, visitors
from clicktide.functions.hashing import visitor_bit_index
from clicktide.functions.time import day_end_ms, local_day
from clicktide.operators.ordered import EVENT_TIME_ORDER
from clicktide.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR, LOGINS, ORDERS
from tests.support import to_multiset, create_dataframe


def make_login_attempts(spark, script):
    """Build one user's login attempts in arrival order: ``f3`` is a failure at second 3, ``s4`` a success at second 4."""
    states = {"f": "fail", "s": "success", "?": None}
    rows = [
        (seq, 1, "192.0.2.1", states[token[0]], int(token[1:]))
        for seq, token in enumerate(script.split())
    ]
    return create_dataframe(spark, LOGINS.schema, rows)


def spans(warnings):
    return sorted(map(tuple, warnings.select("first_fail_s", "last_fail_s").collect()))


def test_hot_items_breaks_ties_by_item_id(spark):
    views = create_dataframe(
        spark,
        BEHAVIOR.schema,
        [(item, 1, item, 1, "pv", 0) for item in (6, 5, 4, 3, 2, 1)],
    )
    expected = [
        (end_s * 1000, item, item, 1)
        for end_s in range(300, 3601, 300)
        for item in range(1, 6)
    ]
    assert to_multiset(items.hot_items(views)) == to_multiset(expected)


def test_visitor_bit_index_matches_known_values(spark):
    expected = {0: 48, 149: 185_558, -(2**63): 264_402_398}
    users = create_dataframe(spark, "user_id bigint", [(user,) for user in expected])
    assert dict(users.select("user_id", visitor_bit_index()).collect()) == expected


@pytest.mark.parametrize(
    ("bits", "seed"), [(1 << 29, 61), (1000, 31), (1 << 52, 2**40 + 1)]
)
def test_visitor_bit_index_matches_polynomial_hash_for_all_id_lengths_and_signs(
    spark, bits, seed
):
    ids = [
        sign * n
        for digits in range(19)
        for n in (10**digits, 2**63 // 10**digits - 1)
        for sign in (1, -1)
    ]
    expected = {
        user: reduce(lambda acc, char: (acc * seed + ord(char)) % bits, str(user), 0)
        for user in ids
    }
    users = create_dataframe(spark, "user_id bigint", [(user,) for user in ids])
    assert (
        dict(
            users.select("user_id", visitor_bit_index("user_id", bits, seed)).collect()
        )
        == expected
    )


def test_saturated_bitmap_count_equals_bitmap_size(spark):
    views = create_dataframe(
        spark, BEHAVIOR.schema, [(user, user, 1, 1, "pv", 0) for user in range(20_000)]
    )
    assert visitors.unique_visitors_bitmap(views, bits=128).first().cnt == 128


@pytest.mark.parametrize(
    ("ahead_s", "counted", "late"),
    [(660, [("/late", 600_000, 1, 1)], []), (661, [], [(2,)])],
)
def test_request_at_allowed_lateness_boundary(spark, ahead_s, counted, late):
    requests = create_dataframe(
        spark,
        ACCESS.schema,
        [(1, "a", "-", ahead_s, "POST", "/"), (2, "a", "-", 0, "GET", "/late")],
    )
    assert to_multiset(pages.url_counts_with_lateness(requests)) == to_multiset(counted)
    assert to_multiset(
        pages.dropped_late_requests(
            pages.page_requests_with_high_watermark(requests)
        ).select("seq")
    ) == to_multiset(late)


@pytest.mark.parametrize(
    ("count", "warned_at"), [(100, []), (101, [(100,)]), (102, [(100,)])]
)
def test_click_cap_keeps_first_100_by_arrival_and_warns_once(spark, count, warned_at):
    clicks = create_dataframe(
        spark,
        AD_CLICKS.schema,
        [(seq, 1, 1, "p", "c", 1000 - seq) for seq in range(count)],
    )
    assert to_multiset(ads.cap_ad_clicks(clicks).select("seq")) == to_multiset(
        (seq,) for seq in range(100)
    )
    assert to_multiset(ads.click_blacklist(clicks).select("seq")) == to_multiset(
        warned_at
    )


def test_click_cap_resets_at_midnight_in_configured_time_zone(spark):
    clicks = create_dataframe(
        spark,
        AD_CLICKS.schema,
        [(1, 1, 1, "p", "c", 16 * 3600 - 1), (2, 1, 1, "p", "c", 16 * 3600)],
    )
    assert to_multiset(
        ads.cap_ad_clicks(clicks, cap=1).select("click_day")
    ) == to_multiset([(date(1970, 1, 1),), (date(1970, 1, 2),)])
    assert ads.cap_ad_clicks(clicks, cap=1, time_zone="UTC").count() == 1


def test_dst_transition_day_ends_at_local_midnight(spark):
    noon = create_dataframe(spark, "epoch_s bigint", [(1_743_336_000,)])
    day = local_day("epoch_s", "Europe/Berlin")
    assert tuple(noon.select(day, day_end_ms(day, "Europe/Berlin")).first()) == (
        date(2025, 3, 30),
        1_743_372_000_000,
    )


@pytest.mark.parametrize(
    ("script", "by_arrival", "by_time"),
    [
        ("f0 f2 f5", [(0, 2)], [(0, 2)]),
        ("f100 f10", [(100, 10)], []),
        ("f2 f3 s0 f5", [(2, 3)], [(2, 3), (3, 5)]),
    ],
)
def test_login_fail_pairs_by_arrival_and_event_time(spark, script, by_arrival, by_time):
    assert (
        spans(logins.login_fail_pairs(make_login_attempts(spark, script))) == by_arrival
    )
    assert (
        spans(
            logins.login_fail_pairs(
                make_login_attempts(spark, script), order=EVENT_TIME_ORDER
            )
        )
        == by_time
    )


@pytest.mark.parametrize(
    ("script", "streaks", "sequences"),
    [
        ("f0 f1 f2 f3", [(0, 2), (1, 3)], [(0, 2), (1, 3)]),
        ("f0 f1 f3", [(0, 3)], []),
        ("f0 f1 f5", [], []),
        ("f0 f0 ?0 f0", [], []),
    ],
)
def test_three_consecutive_login_failures(spark, script, streaks, sequences):
    assert (
        spans(logins.login_fail_streaks(make_login_attempts(spark, script))) == streaks
    )
    assert (
        spans(logins.login_fail_sequence(make_login_attempts(spark, script)))
        == sequences
    )


@pytest.mark.parametrize(
    ("script", "episodes"),
    [
        ("f0 f1 f2 f3 f4", [(0, 2), (3, 4)]),
        ("f0 f1 s2", []),
        ("f0 f1 s3", [(0, 1)]),
        ("f0 f1 s1 f1 f3", [(1, 3)]),
    ],
)
def test_login_fail_bursts(spark, script, episodes):
    assert (
        spans(logins.login_fail_bursts(make_login_attempts(spark, script))) == episodes
    )


def test_warnings_merge_into_one_incident_only_if_they_share_an_attempt(spark):
    incidents = logins.login_fail_incidents(
        make_login_attempts(spark, "f0 f0 f4 f8 f8 f20 f20 f20")
    )
    incident_stats = incidents.select(
        "first_fail_s", "last_fail_s", "warnings", "fails"
    )
    assert to_multiset(incident_stats) == to_multiset([(0, 8, 2, 5), (20, 20, 1, 3)])


def test_order_pay_status_classifies_paid_and_timed_out_orders(spark):
    events_by_order = {
        1: [("create", 0), ("pay", 899)],
        2: [("create", 0), ("pay", 900)],
        3: [("create", 0), ("modify", 1), ("pay", 9), ("pay", 5)],
        4: [("pay", 0), ("create", 0)],
        5: [("pay", 0)],
    }
    events = [
        (order_id, event_type, "", time)
        for order_id, order_events in events_by_order.items()
        for event_type, time in order_events
    ]
    rows = [(seq, *event) for seq, event in enumerate(events)]
    status = orders.order_pay_status(
        create_dataframe(spark, ORDERS.schema, rows)
    ).select("order_id", "result_state", "pay_s")
    assert to_multiset(status) == to_multiset(
        [(1, "paid", 899), (2, "timeout", None), (3, "paid", 5), (4, "timeout", None)]
    )


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    events = create_dataframe(
        spark,
        BEHAVIOR.schema,
        [(time, 1, 1, 1, "pv", time) for time in (0, 1800, 3601)],
    )
    assert to_multiset(
        shopping.visitor_sessions(events).select("start_s", "end_s")
    ) == to_multiset([(0, 1800), (3601, 3601)])
