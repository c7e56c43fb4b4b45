"""Brute-force attack detection on login attempts.

Unless stated otherwise, a user's attempts are ordered by event time, then by arrival order. Attempts are not
deduplicated, and any state other than ``fail`` ends a run of consecutive failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import (
    all_of,
    is_failed_login,
    is_successful_login,
    all_not_null,
)
from clicktide.operators.intervals import with_episode_start
from clicktide.operators.joins import lookup_join, union_all
from clicktide.operators.ordered import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    RowOrder,
    preceding_max,
    preceding_sum,
)
from clicktide.operators.patterns import match_sequence, with_next_match
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    compact_spans,
    distinct_spans,
    event_spans,
    sum_per_window,
)
from clicktide.session import materialize

# Thresholds and warning templates for the four fixed detection rules.
PAIR_WITHIN_S = 2
BURST_WITHIN_S = 2
SEQUENCE_WITHIN_S = 3
STREAK_FAILS = 3
STREAK_WITHIN_S = 5
PAIR_WARNING = "login fail two times in {within_s}s"
BURST_WARNING = "login fail in {within_s}s for%stimes"
SEQUENCE_WARNING = "login fail three times in {within_s}s"
STREAK_WARNING = "login fail {fails} times in {within_s}s"


def filter_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Keep attempts with a non-null user and timestamp."""
    return attempts.filter(all_not_null("user_id", "epoch_s"))


def login_fail_pairs(
    attempts: DataFrame,
    within_s: int = PAIR_WITHIN_S,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Detect two consecutive failures where the second is at most ``within_s`` after the first.

    In arrival order, the second failure may have an earlier timestamp. Such out-of-order pairs always match.
    """
    steps = dict.fromkeys(("first", "last"), is_failed_login())
    matches = match_sequence(attempts, ["user_id"], steps, within_s + 1, order)
    return matches.select(
        "last.seq",
        *_warning_columns("first", "last", PAIR_WARNING.format(within_s=within_s)),
    )


def login_fail_sequence(
    attempts: DataFrame, within_s: int = SEQUENCE_WITHIN_S
) -> DataFrame:
    """Detect three consecutive failures spanning less than ``within_s``, reporting the ``seq`` of each."""
    steps = dict.fromkeys(("first", "second", "third"), is_failed_login())
    matches = match_sequence(attempts, ["user_id"], steps, within_s)
    seq_cols = [F.col(step)["seq"].alias(f"{step}_seq") for step in steps]
    return matches.select(
        *seq_cols,
        *_warning_columns("first", "third", SEQUENCE_WARNING.format(within_s=within_s)),
    )


def login_fail_streaks(
    attempts: DataFrame, n_failures: int = STREAK_FAILS, within_s: int = STREAK_WITHIN_S
) -> DataFrame:
    """Detect ``n_failures`` consecutive failures spanning less than ``within_s``. Matches may overlap."""
    steps = _step_names(n_failures)
    matches = match_sequence(
        attempts, ["user_id"], dict.fromkeys(steps, is_failed_login()), within_s
    )
    message = STREAK_WARNING.format(fails=n_failures, within_s=within_s)
    return matches.select(
        f"{steps[-1]}.seq", *_warning_columns(steps[0], steps[-1], message)
    )


def login_fail_bursts(
    attempts: DataFrame, min_failures: int = 2, within_s: int = BURST_WITHIN_S
) -> DataFrame:
    """Detect episodes with at least ``min_failures`` failures.

    If no episode is active, a failure starts one with a fixed deadline ``within_s`` later. The episode includes all
    failures up to the deadline. Any other attempt up to the deadline cancels it, and the next failure starts a new one.
    """
    outcomes = filter_valid_attempts(attempts).select(
        "user_id", *EVENT_TIME_ORDER, is_failed_login().alias("failed")
    )
    failures = with_next_match(
        outcomes, ["user_id"], "interruption", ~F.col("failed")
    ).filter("failed")
    # A failure interrupted within the same second is always cancelled, regardless of earlier attempts.
    failures_per_second = (
        failures.filter("NOT interruption.epoch_s <=> epoch_s")
        .groupBy(
            "user_id", F.col("interruption.epoch_s").alias("interrupted_s"), "epoch_s"
        )
        .agg(F.min("seq").alias("seq"), F.count("*").alias("fails"))
    )
    run_keys = ["user_id", "interrupted_s"]
    episodes = (
        with_episode_start(failures_per_second, run_keys, within_s)
        .filter(
            F.isnull("interrupted_s")
            | (F.expr("interrupted_s - episode_start_s") > within_s)
        )
        .groupBy(*run_keys, F.col("episode_start_s").alias("first_fail_s"))
        .agg(
            F.min_by("seq", "epoch_s").alias("seq"),
            F.max("epoch_s").alias("last_fail_s"),
            F.sum("fails").alias("fails"),
        )
    )
    message = F.format_string(BURST_WARNING.format(within_s=within_s), "fails").alias(
        "warning_msg"
    )
    return episodes.filter(F.col("fails") >= min_failures).select(
        "seq", "user_id", "first_fail_s", "last_fail_s", "fails", message
    )


def login_fail_incidents(
    attempts: DataFrame, n_failures: int = STREAK_FAILS, within_s: int = STREAK_WITHIN_S
) -> DataFrame:
    """Merge streak warnings that share an attempt, directly or transitively, into one incident."""
    steps = _step_names(n_failures)
    matches = match_sequence(
        attempts,
        ["user_id"],
        dict.fromkeys(steps, is_failed_login()),
        within_s,
        columns=("seq", "ip"),
    )
    last_attempt_cols = [
        F.col(steps[-1])[name].alias(name) for name in EVENT_TIME_ORDER
    ]
    warnings = materialize(
        matches.select("user_id", *last_attempt_cols, F.array(*steps).alias("streak")),
        "login-streaks",
    )

    order = RowOrder.of(warnings, ["user_id"], EVENT_TIME_ORDER)
    lagged = order.previous(warnings, F.element_at("streak", -1), ["covered_to"])
    with_starts = lagged.withColumn(
        "opening", F.expr("if(streak[0] <= covered_to, NULL, streak[0])")
    )
    forward_filled = order.running(with_starts, last_opening=preceding_max("opening"))
    # Deduplicate attempts by assigning each to the first warning that includes it.
    incident_attempts = forward_filled.selectExpr(
        "user_id",
        "coalesce(opening, last_opening) AS opening",
        "seq",
        "covered_to",
        "explode(streak) AS attempt",
    ).filter("covered_to IS NULL OR attempt > covered_to")
    incidents = incident_attempts.groupBy(
        "opening.seq", "user_id", F.col("opening.epoch_s").alias("first_fail_s")
    )
    return incidents.agg(
        F.max("attempt.epoch_s").alias("last_fail_s"),
        F.expr("count_if(attempt.seq = seq) AS warnings"),
        F.count("*").alias("fails"),
        F.count_distinct("attempt.ip").alias("addresses"),
    )


def success_after_streak(
    attempts: DataFrame, n_failures: int = STREAK_FAILS, within_s: int = STREAK_WITHIN_S
) -> DataFrame:
    """Detect possible account takeovers: successful logins immediately following a streak of rapid failures.

    The ``fails`` column counts all consecutive failures before the login. ``new_ip`` indicates whether this is the
    user's first successful login from that IP address.
    """
    outcomes = filter_valid_attempts(attempts).select(
        "user_id",
        "ip",
        *EVENT_TIME_ORDER,
        is_failed_login().alias("failed"),
        is_successful_login().alias("succeeded"),
    )
    order = RowOrder.of(outcomes, ["user_id"], EVENT_TIME_ORDER)
    lag_cols = _step_names(n_failures)
    history = order.previous(
        outcomes, F.when(F.col("failed"), F.col("epoch_s")), lag_cols
    )
    history = order.running(
        history, fails_so_far=preceding_sum(F.col("failed").cast("long"))
    )
    history = order.running(
        history,
        fails_before_run=preceding_max(F.expr("if(failed, NULL, fails_so_far)")),
    )
    follows_streak = all_of(map(F.isnotnull, lag_cols)) & (
        F.col(lag_cols[0]) - F.col(lag_cols[-1]) < within_s
    )

    sort_key = F.struct(*EVENT_TIME_ORDER)
    successes = outcomes.filter("succeeded AND ip IS NOT NULL")
    first_logins = successes.groupBy("user_id", "ip").agg(
        F.min(sort_key).alias("debut")
    )
    return lookup_join(
        history.filter(F.col("succeeded") & follows_streak),
        first_logins,
        ["user_id", "ip"],
        "left",
    ).select(
        "seq",
        "user_id",
        "ip",
        F.col("epoch_s").alias("success_s"),
        F.expr("fails_so_far - zeroifnull(fails_before_run) AS fails"),
        (sort_key == F.col("debut")).alias("new_ip"),
    )


def password_spraying_ips(
    attempts: DataFrame,
    min_users: int = 5,
    windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES,
) -> DataFrame:
    """Detect IPs with failed logins for at least ``min_users`` accounts in a window, which per-user rules miss."""
    valid_attempts = filter_valid_attempts(attempts).filter(all_not_null("ip"))
    failures = valid_attempts.filter(is_failed_login())
    user_spans = distinct_spans(failures, ["ip"], "user_id", windows).withColumnRenamed(
        "cnt", "failed_users"
    )
    outcome_spans = event_spans(valid_attempts, windows).withColumns(
        {
            "fails": is_failed_login().cast("long"),
            "successes": is_successful_login().cast("long"),
        }
    )
    count_cols = ["failed_users", "fails", "successes"]
    spans = compact_spans(
        union_all([user_spans, outcome_spans]).fillna(0, count_cols), ["ip"], count_cols
    )

    # Few IPs reach the threshold across the entire log, so filter to those before aggregating per window.
    candidate_ips = (
        failures.groupBy("ip")
        .agg(F.count_distinct("user_id").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    totals = sum_per_window(
        lookup_join(spans, candidate_ips, ["ip"], "left_semi"),
        ["ip"],
        windows,
        count_cols,
    )
    return totals.filter(F.col("failed_users") >= min_users)


def _step_names(count: int) -> list[str]:
    return [f"fail_{i}" for i in range(1, count + 1)]


def _warning_columns(first_step: str, last_step: str, message: str) -> list[Column]:
    return [
        F.col("user_id"),
        F.col(first_step)["epoch_s"].alias("first_fail_s"),
        F.col(last_step)["epoch_s"].alias("last_fail_s"),
        F.lit(message).alias("warning_msg"),
    ]
