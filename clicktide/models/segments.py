"""K-means segmentation of users by their view, cart, favorite and purchase counts."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_not_null
from clicktide.session import materialize
from clicktide.sources.sinks import read_record, write_record

NUM_SEGMENTS = 5

# Output column -> the behavior that it counts.
_COUNT_COLUMNS = {
    "page_views": "pv",
    "carts": "cart",
    "favs": "fav",
    "purchases": "buy",
}


def activity_counts(events: DataFrame) -> DataFrame:
    """Count views, carts, favorites and purchases per user."""
    count_exprs = [
        F.count_if(F.col("behavior") == behavior).alias(name)
        for name, behavior in _COUNT_COLUMNS.items()
    ]
    return events.filter(all_not_null("user_id")).groupBy("user_id").agg(*count_exprs)


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centers in ``log(1 + count)`` space, ordered from least to most active."""

    centers: list[list[float]]

    @classmethod
    def fit(cls, users: DataFrame, n_segments: int = NUM_SEGMENTS) -> SegmentModel:
        """Fit k-means on :func:`activity_counts`, first grouping users with equal counts into one weighted point."""
        features = array_to_vector(F.array(*map(F.log1p, _COUNT_COLUMNS))).alias(
            "features"
        )
        points = users.groupBy(*_COUNT_COLUMNS).count().select(features, "count")
        # With no more points than segments, skip training and use each point as a center.
        centers = [row.features.toArray() for row in points.take(n_segments + 1)]
        if len(centers) > n_segments:
            estimator = KMeans(
                k=n_segments,
                weightCol="count",
                initSteps=n_segments,
                maxIter=100,
                tol=0.01,
                seed=0,
            )
            centers = estimator.fit(points).clusterCenters()
        return cls(
            sorted((center.tolist() for center in centers), key=sum)
            or [[0.0] * len(_COUNT_COLUMNS)]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load a saved model."""
        return cls(**read_record(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path."""
        write_record(spark, path, asdict(self))

    def assign(self, users: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest cluster center, to the output of :func:`activity_counts`."""
        distances = [
            sum(
                (F.log1p(name) - value) ** 2
                for name, value in zip(_COUNT_COLUMNS, center, strict=True)
            )
            for center in self.centers
        ]
        candidates = [
            F.struct(distance, F.lit(index).alias("segment"))
            for index, distance in enumerate(distances)
        ]
        return users.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def segment_visitors(
    events: DataFrame, output_path: str, n_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's counts and ``segment``, and save the model to ``output_path/model`` for scoring new users."""
    users = materialize(activity_counts(events), "activity")
    model = SegmentModel.fit(users, n_segments)
    model.save(events.sparkSession, f"{output_path}/model")
    return model.assign(users)
