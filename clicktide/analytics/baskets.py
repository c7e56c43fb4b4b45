"""Market basket analysis of items purchased by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_purchase, all_not_null
from clicktide.operators.joins import (
    lookup_join,
    salted_lookup_join,
    estimate_salt_counts,
)
from clicktide.operators.ranking import top_n_per_group
from clicktide.session import materialize, materialize_and_measure

_PAIR_KEYS = ["item_id", "partner_id"]


def items_bought_together(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each item's top ``n`` co-purchased items by ``shared_buyers``, with ``confidence`` and ``lift``.

    The result is exact, but an item is never joined to the full basket of its top buyer (the buyer with the largest
    basket). A pair purchased only by that buyer has a count of 1, so it can rank only if the partner has one of the
    lowest IDs in that basket. This keeps the cost linear for a single account that buys the entire catalog. Ties are
    broken by the lowest ``partner_id``.
    """
    purchases = (
        events.filter(is_purchase() & all_not_null("user_id", "item_id"))
        .select("user_id", "item_id")
        .distinct()
    )
    purchases = materialize(purchases, "purchases")
    basket_sizes, n_buyers = materialize_and_measure(
        purchases.groupBy("user_id").count(), "baskets", F.count("*")
    )
    user_salts = estimate_salt_counts(purchases, ["user_id"])
    item_salts = estimate_salt_counts(purchases, ["item_id"])
    buyers_by_item = salted_lookup_join(
        purchases, basket_sizes, ["user_id"], salts=user_salts
    ).groupBy("item_id")
    agg_exprs = [
        F.expr("count(*) AS buyers"),
        F.expr("max((count, user_id)).user_id AS user_id"),
    ]
    top_buyers = materialize(buyers_by_item.agg(*agg_exprs), "biggest-buyers")

    partners = purchases.withColumnRenamed("item_id", "partner_id")
    other_buyers = lookup_join(
        purchases, top_buyers, ["item_id", "user_id"], "left_anti"
    )
    other_buyer_pairs = salted_lookup_join(
        other_buyers, partners, ["user_id"], salts=user_salts
    )
    top_buyer_pairs = salted_lookup_join(
        top_buyers,
        top_n_per_group(partners, ["user_id"], ["partner_id"], n + 1),
        ["user_id"],
    )
    candidates = other_buyer_pairs.selectExpr(*_PAIR_KEYS, "1 AS others").union(
        top_buyer_pairs.selectExpr(*_PAIR_KEYS, "0")
    )
    pair_counts = (
        candidates.filter("item_id != partner_id")
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("others").alias("others"))
    )

    pair_counts = salted_lookup_join(
        pair_counts, top_buyers, ["item_id"], salts=item_salts
    )
    join_keys = ["user_id", "partner_id"]
    purchase_flags = partners.withColumn("by_biggest", F.lit(1))
    flagged_pairs = salted_lookup_join(
        pair_counts,
        purchase_flags,
        join_keys,
        "left",
        estimate_salt_counts(top_buyer_pairs, join_keys),
    )
    pair_totals = flagged_pairs.selectExpr(
        *_PAIR_KEYS, "buyers", "others + zeroifnull(by_biggest) AS shared_buyers"
    )
    top_pairs = top_n_per_group(
        pair_totals, ["item_id"], [F.desc("shared_buyers"), "partner_id"], n
    )
    partner_counts = top_buyers.selectExpr(
        "item_id AS partner_id", "buyers AS partner_buyers"
    )
    return salted_lookup_join(
        materialize(top_pairs, "partners"), partner_counts, ["partner_id"]
    ).selectExpr(
        "item_id",
        "row_num",
        "partner_id",
        "shared_buyers",
        "shared_buyers / buyers AS confidence",
        f"shared_buyers * {n_buyers}D / (buyers * partner_buyers) AS lift",
    )
