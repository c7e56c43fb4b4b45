"""Logistic regression, trained with MLlib and scored as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.sinks import read_record, write_record

_RIDGE = 0.02
_ROC_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients for named feature columns."""

    features: list[str]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit on a non-null boolean label. If either class is missing, the model predicts the smoothed base rate."""
        positives, total = train_df.agg(F.count_if(label_col), F.count("*")).first()
        if positives in (0, total):
            return cls(
                list(features),
                [0.0] * len(features),
                math.log((positives + 1) / (total - positives + 1)),
            )
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        estimator = LogisticRegression(regParam=_RIDGE, tol=1e-4)
        model = estimator.fit(
            assembled.select("features", F.col(label_col).cast("double").alias("label"))
        )
        return cls(
            list(features), model.coefficients.toArray().tolist(), model.intercept
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a saved model."""
        return cls(**read_record(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path."""
        write_record(spark, path, asdict(self))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = "".join(
            f" + {weight!r}D * {name}"
            for name, weight in zip(self.features, self.weights, strict=True)
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")


def ranking_metrics(scored: DataFrame, label_col: str) -> dict[str, float]:
    """Return the counts of ``positives`` and ``negatives``, and the ROC AUC of ``score``.

    The AUC is approximated from a histogram with a fixed number of bins. It is NaN if either class is missing.
    """
    histogram = (
        scored.groupBy(F.floor(F.col("score") * _ROC_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for row in sorted(histogram):
        concordant_pairs += row.positives * (negatives + row.negatives / 2)
        positives = positives + row.positives
        negatives = negatives + row.negatives
    auc = (
        concordant_pairs / (positives * negatives)
        if positives and negatives
        else math.nan
    )
    return {"positives": positives, "negatives": negatives, "roc_auc": auc}
