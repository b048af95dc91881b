"""Classify document quality with regularised quadratic discriminant analysis (QDA) on full-text statistics.

High-quality texts cluster together, while low-quality ones deviate in many directions. Per-class covariances capture
this, which a linear decision boundary cannot. Fitting aggregates moments in one pass, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pricewright.batches import to_matrix
from pricewright.execution import repartition_if_small
from pricewright.llm.frames import doc_id, checkpoint_and_cleanup, text_or_empty
from pricewright.llm.text_statistics import text_statistics
from pricewright.operators.moments import Moments, moments_by_group

MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. `whitening` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A QDA model holding the prior log-odds of label 1 and, if both labels were seen in training, their densities."""

    prior: float
    densities: tuple[Gaussian, ...] = ()

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        ridge: float = 0.01,
    ) -> "QualityModel":
        """Fit on the `compute_document_statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

        Each class covariance is shrunk towards the pooled covariance by `pooling` (more for small classes), and
        then towards the overall feature variances by `ridge`. Labels are deduplicated, and a document with both
        labels contributes to both classes. If either class is missing, the model scores every text with the
        smoothed proportion of label 1, which is 0.5 when there are no labels.
        """
        labels = (
            labels.select(doc_id(), col("quality").cast("int"))
            .filter(col("quality").isin(0, 1))
            .distinct()
        )
        training_df = statistics_df.select("doc_id", "statistics").join(
            checkpoint_and_cleanup(labels), "doc_id"
        )
        class_moments = moments_by_group(training_df, col("statistics"), col("quality"))
        n_negative, n_positive = (
            class_moments[label].count if label in class_moments else 0
            for label in (0, 1)
        )
        prior = float(np.log((n_positive + 1) / (n_negative + 1)))
        if len(class_moments) < 2:
            return cls(prior)

        total_moments = class_moments[0] + class_moments[1]
        pooled_covariance = (
            class_moments[0].scatter + class_moments[1].scatter
        ) / total_moments.count
        variances = np.diag(
            np.maximum(
                np.diag(total_moments.scatter) / total_moments.count, MIN_VARIANCE
            )
        )

        def fit_density(moments: Moments) -> Gaussian:
            shrinkage = max(
                pooling, len(moments.mean) / (len(moments.mean) + moments.count)
            )
            covariance = (
                1 - shrinkage
            ) * moments.scatter / moments.count + shrinkage * pooled_covariance
            return Gaussian.of(
                moments.mean, (1 - ridge) * covariance + ridge * variances
            )

        return cls(
            prior, (fit_density(class_moments[0]), fit_density(class_moments[1]))
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `features`."""
        log_odds = np.full(len(features), self.prior)
        if self.densities:
            log_odds += self.densities[1].log_density(features) - self.densities[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column) -> Column:
        """Return `probability` as a column expression."""

        @arrow_udf("double")
        def score_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probability(to_matrix(vectors)))

        return score_udf(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and the `statistics` feature vector of its full `text`."""
    texts_df = repartition_if_small(documents.select(doc_id(), text_or_empty()))
    return texts_df.select("doc_id", text_statistics(col("text")).alias("statistics"))


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` and return `doc_id`, `score` and `predicted` for every row, including duplicates.

    Texts are read once. Null text is scored as an empty string, rows with a null id are scored but excluded from
    training, and a score of exactly 0.5 predicts 1. Columns other than `doc_id` and `text` are ignored.
    """
    statistics_df = checkpoint_and_cleanup(compute_document_statistics(documents))
    scored_df = statistics_df.select(
        "doc_id",
        QualityModel.fit(statistics_df, labels).score(col("statistics")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
