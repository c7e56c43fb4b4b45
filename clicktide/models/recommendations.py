"""Personalized top-N recommendations of unseen items.

Users with the same preferred category form an *audience*. Items are ranked by popularity within the user's audience,
falling back to overall popularity. All members of an audience share one ranking, so the exact top unseen items are
found without cross joining users and items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.analytics.items import filter_item_views
from clicktide.functions.predicates import all_not_null
from clicktide.models.holdout import holdout_start_s
from clicktide.operators.joins import lookup_join, union_all
from clicktide.operators.ordered import with_row_number
from clicktide.operators.ranking import top_n_per_group
from clicktide.session import run_concurrently, materialize, materialize_and_measure

HOLDOUT_DAYS = 3
LIST_LENGTH = 10

_PAIR_KEYS = ["user_id", "item_id"]


@dataclass(frozen=True)
class Recommender:
    """Item rankings (``overall`` and ``by_audience``), and the ranks of the items that each user has ``seen``."""

    seen: DataFrame
    overall: DataFrame
    by_audience: DataFrame

    @classmethod
    def fit(cls, views: DataFrame, path: str) -> Recommender:
        """Fit the model on item views and save it to a new path."""
        spark = views.sparkSession
        pairs = views.groupBy(*_PAIR_KEYS).agg(
            F.min("category_id").alias("category_id")
        )
        pairs, n_pairs = materialize_and_measure(pairs, "seen", F.count("*"))
        audience_views = lookup_join(
            pairs.select(*_PAIR_KEYS), _assign_audiences(pairs, n_pairs), ["user_id"]
        )
        items = pairs.groupBy("item_id").agg(
            F.count("*").alias("viewers"), (F.count("*") / (n_pairs + 1)).alias("score")
        )
        audience_views, overall = run_concurrently(
            spark,
            lambda: materialize(audience_views, "members"),
            lambda: _save_ranking(
                items, [], "item_id", "overall_rank", f"{path}/overall"
            ),
        )

        counts = audience_views.groupBy("audience", "item_id").agg(
            F.count("*").alias("viewers")
        )
        scored = lookup_join(counts, overall.drop("viewers"), ["item_id"]).withColumn(
            "score", F.expr("viewers + score")
        )
        by_audience = _save_ranking(
            scored, ["audience"], "overall_rank", "audience_rank", f"{path}/by_audience"
        )
        lookup_join(
            audience_views,
            by_audience.drop("viewers", "score"),
            ["audience", "item_id"],
        ).write.parquet(f"{path}/seen")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        """Load a saved model."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("seen", "overall", "by_audience")
            )
        )

    def popular(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return the popularity baseline: each user's ``n`` unseen items with the most viewers overall."""
        return self._best_unseen(self.overall, [], "overall_rank", n)

    def recommend(
        self, n: int = LIST_LENGTH, popular: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``n`` unseen items as ``user_id``, ``row_num``, ``item_id``, ``score``.

        The score is the item's viewer count in the user's audience plus its overall share of views, which is below 1.
        Pass the result of :meth:`popular`, if available, to avoid recomputing it.
        """
        audience_candidates = self._best_unseen(
            self.by_audience, ["audience"], "audience_rank", n
        )
        candidates = [
            audience_candidates,
            self.popular(n) if popular is None else popular,
        ]
        scored = (
            union_all(candidates)
            .repartition("user_id")
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("score").alias("score"))
        )
        top_items = top_n_per_group(
            scored, ["user_id"], [F.desc("score"), "item_id"], n
        )
        return top_items.select("user_id", "row_num", "item_id", "score")

    def _best_unseen(
        self, ranking: DataFrame, group_cols: Sequence[str], rank_col: str, n: int
    ) -> DataFrame:
        """Return each user's top ``n`` unseen items from ``ranking``.

        The k-th unseen item has rank k plus the number of seen items that have fewer than k unseen ones before them.
        """
        keys = ["user_id", *group_cols]
        ranks_sql = ", ".join(
            f"{k} + count_if({rank_col} - nth_seen < {k})" for k in range(1, n + 1)
        )
        seen_by_user = with_row_number(
            self.seen, ["user_id"], [rank_col], "nth_seen"
        ).groupBy(*keys)
        unseen_ranks = seen_by_user.agg(F.expr(f"array({ranks_sql}) AS ranks")).select(
            *keys, F.explode("ranks").alias(rank_col)
        )
        return lookup_join(unseen_ranks, ranking, [*group_cols, rank_col]).select(
            *_PAIR_KEYS, "score"
        )


def recommend_items(
    events: DataFrame,
    output_path: str,
    n: int = LIST_LENGTH,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Generate recommendations as of ``holdout_days`` before the end of the log.

    The model is saved to ``output_path/model``. Hit counts for the model and the popularity baseline are written to
    ``output_path/quality``. A hit is a recommended item that the user viewed during the holdout period.
    """
    views = filter_item_views(events).filter(all_not_null("user_id"))
    is_holdout = F.col("epoch_s") >= holdout_start_s(views, holdout_days)
    model = Recommender.fit(views.filter(~is_holdout), f"{output_path}/model")
    popular = materialize(model.popular(n), "popular")
    recommended = materialize(model.recommend(n, popular), "recommended")

    predictions = union_all(
        [
            recommended.selectExpr(*_PAIR_KEYS, "true AS own"),
            popular.selectExpr(*_PAIR_KEYS, "false AS own"),
        ]
    )
    hits = predictions.join(
        views.filter(is_holdout).select(*_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_semi"
    )
    hits.selectExpr(
        "count_if(own) AS hits", "count_if(NOT own) AS popularity_hits"
    ).write.parquet(f"{output_path}/quality")
    return recommended


def _assign_audiences(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Assign each user an ``audience``: the category where their item count most exceeds the expected count.

    The expected count is the user's total item count times the category's overall share.
    """
    counts = pairs.groupBy("user_id", "category_id").count()
    user_totals = counts.groupBy("user_id").agg(F.sum("count").alias("of_user"))
    category_shares = counts.groupBy("category_id").agg(
        (F.sum("count") / n_pairs).alias("share")
    )
    joined = lookup_join(
        lookup_join(counts, category_shares, ["category_id"]), user_totals, ["user_id"]
    )
    top_categories = top_n_per_group(
        joined, ["user_id"], [F.expr("of_user * share - count"), "category_id"], 1
    )
    return top_categories.selectExpr("user_id", "category_id AS audience")


def _save_ranking(
    items: DataFrame,
    group_cols: Sequence[str],
    tiebreak_col: str,
    rank_col: str,
    path: str,
) -> DataFrame:
    """Rank items within each group by descending viewer count, starting at 1, then save and return the table."""
    sortable = materialize(items, "items").withColumn("_rarity", -F.col("viewers"))
    with_row_number(sortable, group_cols, ["_rarity", tiebreak_col], rank_col).drop(
        "_rarity"
    ).write.parquet(path)
    return items.sparkSession.read.parquet(path)
