"""Queries for login abuse detection and account risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import logins, risk
from clicktide.operators.ordered import EVENT_TIME_ORDER
from clicktide.plans.ads import CLICK_BLACKLIST_SQL
from clicktide.plans.sql_parts import (
    HIGH_WATER_MARK,
    PARSED_LOGINS,
    build_sliding_windows_sql,
    build_valid_events_sql,
)
from clicktide.sources.logs import AD_CLICKS, LOGINS
from clicktide.streaming.logins import (
    LoginFailBurstsJob,
    LoginFailPairsJob,
    LoginFailSequenceJob,
    LoginFailStreaksJob,
    PromptLoginStreaksJob,
)
from clicktide.streaming.replay import replay


def _build_lagged_attempts_sql(
    attempts_sql: str, order_by: str = "epoch_s, seq"
) -> str:
    return f"""
        SELECT *, row_number() OVER w AS nth,
               lag(seq) OVER w AS seq_1, lag(seq, 2) OVER w AS seq_2,
               lag(epoch_s) OVER w AS time_1, lag(epoch_s, 2) OVER w AS time_2,
               failed AND lag(failed) OVER w AS two_fails,
               failed AND lag(failed) OVER w AND lag(failed, 2) OVER w AS three_fails
        FROM (SELECT *, coalesce(login_state = 'fail', false) AS failed FROM ({attempts_sql}))
        WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY {order_by})
    """


def _build_fail_pairs_sql(attempts_sql: str, order_by: str) -> str:
    return f"""
        SELECT seq, user_id, time_1 AS first_fail_s, epoch_s AS last_fail_s, 'login fail two times in 2s' AS warning_msg
        FROM ({_build_lagged_attempts_sql(attempts_sql, order_by)}) WHERE two_fails AND epoch_s - time_1 <= 2
    """


def _build_fail_streaks_sql(attempts_sql: str) -> str:
    return f"""
        SELECT seq, user_id, time_2 AS first_fail_s, epoch_s AS last_fail_s, 'login fail 3 times in 5s' AS warning_msg
        FROM ({_build_lagged_attempts_sql(attempts_sql)}) WHERE three_fails AND epoch_s - time_2 < 5
    """


def _build_user_ips_sql(login_state: str) -> str:
    return f"""
        SELECT DISTINCT user_id, ip FROM login_events WHERE login_state = '{login_state}' AND user_id IS NOT NULL AND ip != ''
    """


_LAGGED_ATTEMPTS = _build_lagged_attempts_sql("FROM login_events")


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failures within two seconds in stored logins, ordered by arrival."""
    return logins.login_fail_pairs(LOGINS.read(spark, data_dir))


LOGIN_FAIL_PAIRS_SQL = _build_fail_pairs_sql("FROM login_events", "seq")


def login_fail_pairs_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failures within two seconds in stored logins, ordered by event time."""
    return logins.login_fail_pairs(LOGINS.read(spark, data_dir), order=EVENT_TIME_ORDER)


LOGIN_FAIL_PAIRS_BY_EVENT_TIME_SQL = _build_fail_pairs_sql(
    "FROM login_events", "epoch_s, seq"
)


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming warnings, emitted on arrival, for two consecutive failures in the raw login feed."""
    return replay(LoginFailPairsJob, spark, LOGINS.lines_feed(data_dir)).result()


LOGIN_FAIL_PAIRS_JOB_SQL = _build_fail_pairs_sql(
    build_valid_events_sql(PARSED_LOGINS), "seq"
)


def login_fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failures within five seconds in stored logins."""
    return logins.login_fail_streaks(LOGINS.read(spark, data_dir))


LOGIN_FAIL_STREAKS_SQL = _build_fail_streaks_sql("FROM login_events")


def login_fail_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming warnings for three consecutive failures within five seconds in the raw login feed."""
    return replay(LoginFailStreaksJob, spark, LOGINS.lines_feed(data_dir)).result()


LOGIN_FAIL_STREAKS_JOB_SQL = _build_fail_streaks_sql(
    build_valid_events_sql(PARSED_LOGINS)
)


def login_streaks_within_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming warnings for failure streaks, using a watermark delay of only three seconds."""
    return replay(PromptLoginStreaksJob, spark, LOGINS.feed(data_dir)).result()


LOGIN_STREAKS_WITHIN_DELAY_SQL = _build_fail_streaks_sql(
    f"FROM login_events QUALIFY coalesce({HIGH_WATER_MARK} - epoch_s < 3, true)"
)


def login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failures within three seconds and report their sequence numbers."""
    return logins.login_fail_sequence(LOGINS.read(spark, data_dir))


LOGIN_FAIL_SEQUENCE_SQL = f"""
    SELECT seq_2 AS first_seq, seq_1 AS second_seq, seq AS third_seq, user_id, time_2 AS first_fail_s,
           epoch_s AS last_fail_s, 'login fail three times in 3s' AS warning_msg
    FROM ({_LAGGED_ATTEMPTS}) WHERE three_fails AND epoch_s - time_2 < 3
"""


def login_fail_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming warnings for three consecutive failures within three seconds."""
    return replay(LoginFailSequenceJob, spark, LOGINS.feed(data_dir)).result()


LOGIN_FAIL_SEQUENCE_JOB_SQL = LOGIN_FAIL_SEQUENCE_SQL


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming warnings for two or more failures in a two-second window starting at the first failure."""
    return replay(LoginFailBurstsJob, spark, LOGINS.feed(data_dir)).result()


LOGIN_FAIL_BURSTS_SQL = f"""
    WITH RECURSIVE attempts AS MATERIALIZED ({_LAGGED_ATTEMPTS}),
    walk AS (
        SELECT user_id, nth, epoch_s, failed, if(failed, seq, NULL) AS open_seq, if(failed, epoch_s, NULL) AS open_s
        FROM attempts WHERE nth = 1
        UNION ALL
        SELECT a.user_id, a.nth, a.epoch_s, a.failed,
               CASE WHEN w.failed AND a.epoch_s <= w.open_s + 2 THEN w.open_seq WHEN a.failed THEN a.seq END,
               CASE WHEN w.failed AND a.epoch_s <= w.open_s + 2 THEN w.open_s WHEN a.failed THEN a.epoch_s END
        FROM walk w JOIN attempts a ON a.user_id = w.user_id AND a.nth = w.nth + 1)
    SELECT open_seq AS seq, user_id, open_s AS first_fail_s, max(epoch_s) AS last_fail_s, count(*) AS fails,
           'login fail in 2s for' || count(*) || 'times' AS warning_msg
    FROM walk WHERE open_seq IS NOT NULL GROUP BY open_seq, user_id, open_s HAVING bool_and(failed) AND count(*) >= 2
"""


def login_fail_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping failure streak warnings into incidents."""
    return logins.login_fail_incidents(LOGINS.read(spark, data_dir))


LOGIN_FAIL_INCIDENTS_SQL = f"""
    WITH attempts AS ({_LAGGED_ATTEMPTS}),
         flagged AS (SELECT user_id, nth,
                            coalesce(nth - lag(nth) OVER (PARTITION BY user_id ORDER BY nth) > 2, true) AS opens
                     FROM attempts WHERE three_fails AND epoch_s - time_2 < 5),
         incidents AS (SELECT user_id, min(nth) - 2 AS first_nth, max(nth) AS last_nth, count(*) AS warnings
                       FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY nth) AS incident
                             FROM flagged)
                       GROUP BY user_id, incident)
    SELECT arg_min(seq, nth) AS seq, user_id, min(epoch_s) AS first_fail_s, max(epoch_s) AS last_fail_s, warnings,
           count(*) AS fails, count(DISTINCT ip) AS addresses
    FROM incidents JOIN attempts USING (user_id) WHERE nth BETWEEN first_nth AND last_nth
    GROUP BY user_id, first_nth, warnings
"""


def login_success_after_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible account takeovers: successful logins directly after three failures within five seconds."""
    return logins.success_after_streak(LOGINS.read(spark, data_dir))


LOGIN_SUCCESS_AFTER_STREAK_SQL = f"""
    WITH attempts AS MATERIALIZED ({_LAGGED_ATTEMPTS})
    SELECT s.seq, s.user_id, s.ip, s.epoch_s AS success_s,
           f.nth - (SELECT coalesce(max(nth), 0) FROM attempts e
                    WHERE e.user_id = s.user_id AND e.nth < s.nth AND NOT e.failed) AS fails,
           CASE WHEN s.ip IS NOT NULL THEN NOT EXISTS (
               FROM attempts e
               WHERE e.user_id = s.user_id AND e.nth < s.nth AND e.login_state = 'success' AND e.ip = s.ip
           ) END AS new_ip
    FROM attempts s JOIN attempts f ON f.user_id = s.user_id AND f.nth = s.nth - 1
    WHERE s.login_state = 'success' AND f.three_fails AND f.epoch_s - f.time_2 < 5
"""


def login_spraying_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: IPs with failed logins on five or more accounts within an hour."""
    return logins.password_spraying_ips(LOGINS.read(spark, data_dir))


LOGIN_SPRAYING_ADDRESSES_SQL = f"""
    SELECT ip, window_end_ms, count(DISTINCT user_id) FILTER (login_state = 'fail') AS failed_users,
           count(*) FILTER (login_state = 'fail') AS fails, count(*) FILTER (login_state = 'success') AS successes
    FROM ({build_sliding_windows_sql("FROM login_events WHERE user_id IS NOT NULL AND ip IS NOT NULL", 3600, 300)})
    GROUP BY ip, window_end_ms HAVING failed_users >= 5
"""


def user_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed-login and click-fraud warnings for each flagged user."""
    return risk.user_risk_summary(
        LOGINS.read(spark, data_dir), AD_CLICKS.read(spark, data_dir)
    )


USER_RISK_SUMMARY_SQL = f"""
    SELECT user_id, count(*) FILTER (kind = 'login') AS login_warnings,
           count(*) FILTER (kind = 'click') AS click_warnings,
           min(warning_s) AS first_warning_s, max(warning_s) AS last_warning_s
    FROM (SELECT user_id, 'login' AS kind, last_fail_s AS warning_s FROM ({LOGIN_FAIL_STREAKS_SQL})
          UNION ALL SELECT user_id, 'click', epoch_s FROM ({CLICK_BLACKLIST_SQL}))
    GROUP BY ALL
"""


def login_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abuse rings: connected components of accounts that share failed-login IPs."""
    return risk.abuse_rings(LOGINS.read(spark, data_dir))


LOGIN_ABUSE_RINGS_SQL = f"""
    WITH RECURSIVE uses AS MATERIALIZED ({_build_user_ips_sql("fail")}),
    rings(user_id, ring_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM uses
        UNION ALL
        SELECT b.user_id, min(r.ring_id)
        FROM rings r JOIN uses a ON a.user_id = r.user_id JOIN uses b ON b.ip = a.ip
        JOIN recurring.rings known ON known.user_id = b.user_id AND r.ring_id < known.ring_id
        GROUP BY b.user_id)
    SELECT user_id, ring_id, ring_users, ring_addresses FROM rings
    JOIN (SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_addresses
          FROM rings JOIN uses USING (user_id) GROUP BY ALL) USING (ring_id)
"""


def blacklist_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts linked to blacklisted ad clickers by shared login IPs, with their hop counts."""
    return risk.blacklist_neighbors(
        AD_CLICKS.read(spark, data_dir), LOGINS.read(spark, data_dir)
    )


BLACKLIST_NEIGHBORS_SQL = f"""
    WITH RECURSIVE uses AS MATERIALIZED ({_build_user_ips_sql("success")}),
    reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, 0, user_id FROM ({CLICK_BLACKLIST_SQL})
        UNION ALL
        SELECT b.user_id, min(r.hops) + 1, min(r.source_user_id)
        FROM reached r JOIN uses a ON a.user_id = r.user_id JOIN uses b ON b.ip = a.ip
        ANTI JOIN recurring.reached known ON known.user_id = b.user_id
        GROUP BY b.user_id)
    FROM reached
"""
