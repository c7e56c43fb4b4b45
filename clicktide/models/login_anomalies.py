"""Per-account anomaly scores for login attempts, including attempts that trigger no fixed rule.

An account's baseline consists of the times of day, IP addresses and outcomes of its attempts on *prior days*. The
baseline counts distinct days rather than attempts, so a high-volume attack cannot make itself look normal. Most
accounts have only a few days of history, so the score also considers other accounts' failures from the same IP address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.analytics.logins import filter_valid_attempts
from clicktide.functions.predicates import is_failed_login
from clicktide.functions.time import DAY_S, HOUR_S, SHOP_ZONE, floor_div, local_seconds
from clicktide.operators.joins import salted_lookup_join, estimate_salt_counts
from clicktide.session import materialize

_DAY_PART_S = 4 * HOUR_S

# Output column -> (feature column, SQL expression for the prior probability of the feature value).
_SURPRISAL_FEATURES = {
    "hour_surprise": ("day_part", "1D / 6"),
    "address_surprise": ("ip", "0.1D"),
    "outcome_surprise": ("failed", "if(failed, 0.2D, 0.8D)"),
}


def login_anomaly_scores(attempts: DataFrame, time_zone: str = SHOP_ZONE) -> DataFrame:
    """Score each attempt that has a user and a timestamp as the sum of three surprisals and ``address_risk``, in bits.

    Surprisal is ``log2((known_days + 1) / (days with the same feature value + its prior probability))``, where
    ``known_days`` is the number of prior days with any attempt. It tends to 0 for a value seen daily, and grows with
    the length of the history for a value never seen before. The address risk is high if most other accounts that used
    the IP address have had a failed login from it.
    """
    local_time_s = local_seconds("epoch_s", time_zone)
    features = filter_valid_attempts(attempts).withColumns(
        {
            "day": floor_div(local_time_s, DAY_S),
            "day_part": floor_div(F.pmod(local_time_s, DAY_S), _DAY_PART_S),
            "failed": is_failed_login(),
        }
    )
    # Attempts with the same keys get the same score, so deduplicate and shuffle the raw rows only for the final join.
    join_keys = [
        "user_id",
        "day",
        *(feature_col for feature_col, _ in _SURPRISAL_FEATURES.values()),
    ]
    distinct_features = materialize(
        features.select(*join_keys).distinct(), "kinds-of-attempts"
    )
    scored = _with_prior_day_count(
        _with_address_risk(distinct_features),
        distinct_features,
        ["user_id"],
        "known_days",
    )
    for surprisal_col, (feature_col, prior) in _SURPRISAL_FEATURES.items():
        scored = _with_prior_day_count(
            scored, distinct_features, ["user_id", feature_col], surprisal_col
        )
        scored = scored.withColumn(
            surprisal_col,
            F.expr(f"log2((known_days + 1) / ({surprisal_col} + {prior}))"),
        )
    base_cols = ["seq", "user_id", "ip", "login_state", "epoch_s", "known_days"]
    score_cols = [*_SURPRISAL_FEATURES, "address_risk"]
    return salted_lookup_join(features, scored, join_keys).selectExpr(
        *base_cols, *score_cols, f"{' + '.join(score_cols)} AS score"
    )


def _with_address_risk(features: DataFrame) -> DataFrame:
    """Add ``address_risk``: ``log2((other accounts on the IP + 1) / (those with no failed login from it + 1))``."""
    ip_users = (
        features.dropna(subset="ip")
        .groupBy("ip", "user_id")
        .agg(F.expr("int(NOT max(failed)) AS clean"))
    )
    ip_stats = ip_users.groupBy("ip").agg(
        F.expr("count(*) AS accounts"), F.expr("sum(clean) AS clean_accounts")
    )
    risks = salted_lookup_join(
        ip_users, ip_stats, ["ip"], salts=estimate_salt_counts(features, ["ip"])
    ).selectExpr(
        "ip", "user_id", "log2(accounts / (clean_accounts - clean + 1)) AS address_risk"
    )
    return features.join(risks, ["ip", "user_id"], "left").fillna(0, "address_risk")


def _with_prior_day_count(
    df: DataFrame, history: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of distinct prior days on which the row's keys appear in ``history``."""
    prior_days = F.row_number().over(Window.partitionBy(*keys).orderBy("day")) - 1
    day_counts = (
        history.select(*keys, "day")
        .distinct()
        .withColumn(output_col, prior_days.cast("long"))
    )
    return salted_lookup_join(
        df,
        day_counts,
        [*keys, "day"],
        salts=estimate_salt_counts(history, [*keys, "day"]),
    )
