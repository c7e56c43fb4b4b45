"""Watch lists that combine the login and click-fraud detectors, and accounts linked by shared IP addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.ads import blacklisted_users, click_blacklist
from clicktide.analytics.logins import login_fail_streaks
from clicktide.functions.predicates import (
    is_failed_login,
    is_successful_login,
    all_not_null,
)
from clicktide.operators.graph import connected_components, compute_hop_distances
from clicktide.operators.joins import salted_lookup_join, union_all
from clicktide.session import ScratchSpace, materialize


def user_risk_summary(attempts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count failed-login streaks and click-cap warnings per flagged user, with the first and last warning time."""
    warnings = union_all(
        [
            login_fail_streaks(attempts).selectExpr(
                "user_id", "last_fail_s AS warning_s", "true AS is_login"
            ),
            click_blacklist(clicks).selectExpr(
                "user_id", "epoch_s AS warning_s", "false AS is_login"
            ),
        ]
    )
    return warnings.groupBy("user_id").agg(
        F.expr("count_if(is_login) AS login_warnings"),
        F.expr("count_if(NOT is_login) AS click_warnings"),
        F.min("warning_s").alias("first_warning_s"),
        F.max("warning_s").alias("last_warning_s"),
    )


def abuse_rings(attempts: DataFrame) -> DataFrame:
    """Group accounts into rings: connected components linked by failed logins from a shared IP address.

    ``ring_id`` is the ring's minimum user ID. Edges link an IP's users to its anchor (minimum user ID), not pairwise.
    """
    with ScratchSpace(attempts.sparkSession) as scratch:
        user_ips = scratch.store(
            _distinct_user_ips(attempts, is_failed_login()), "address-uses"
        )
        anchors = user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor"))
        edges = scratch.store(
            salted_lookup_join(user_ips, anchors, ["ip"]),
            "address-anchors",
            superseding=user_ips,
        )
        components = connected_components(
            edges.selectExpr("user_id AS a", "anchor AS b"), scratch
        )

        # Attribute each IP to its anchor user so that it is counted only once per ring.
        users = edges.groupBy("user_id").agg(
            F.expr("count_if(user_id = anchor) AS addresses")
        )
        members = users.join(
            components.withColumnRenamed("node", "user_id"), "user_id", "left"
        ).selectExpr("user_id", "coalesce(component, user_id) AS ring_id", "addresses")
        members = materialize(members, "ring-members")
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.sum("addresses").alias("ring_addresses")
    )
    return salted_lookup_join(members.drop("addresses"), rings, ["ring_id"])


def blacklist_neighbors(clicks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find accounts reachable from a click-blacklisted user via shared login IPs, with the nearest such user."""
    user_ip_edges = _distinct_user_ips(attempts, is_successful_login()).toDF(
        "node", "hub"
    )
    distances = compute_hop_distances(
        user_ip_edges, blacklisted_users(clicks).toDF("node")
    )
    return distances.toDF("user_id", "hops", "source_user_id")


def _distinct_user_ips(attempts: DataFrame, condition: Column) -> DataFrame:
    return (
        attempts.filter(condition & all_not_null("user_id") & (F.col("ip") != ""))
        .select("user_id", "ip")
        .distinct()
    )
