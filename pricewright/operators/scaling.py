"""Standardisation of feature vectors.

MLlib's StandardScaler uses the sample standard deviation and does not support missing values. This scaler uses
the population standard deviation, ignores nulls when fitting and preserves them when transforming.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, stddev_pop, transform

from pricewright.functions.vectors import literal_array
from pricewright.sources.tables import load_state, save_state


@dataclass(frozen=True)
class Scaler:
    """The mean and standard deviation of each feature. `deviation` is set to 1 for constant features."""

    mean: np.ndarray
    deviation: np.ndarray

    def apply(self, vector: Column) -> Column:
        """Convert the vector's values to z-scores."""
        mean = literal_array(self.mean)
        std = literal_array(self.deviation)
        return transform(vector, lambda x, index: (x - mean[index]) / std[index])

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, path, mean=self.mean, deviation=self.deviation)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        state = load_state(spark, path)
        return cls(state["mean"].to_numpy(), state["deviation"].to_numpy())


def fit_scaler(df: DataFrame, vector: Column, width: int) -> Scaler:
    """Fit a scaler on `vector`, whose values must be finite or null. Each task emits one row per feature."""
    value = col("col").cast("double")
    by_feature = df.select(posexplode(vector)).groupBy("pos")
    stats_df = by_feature.agg(avg(value), stddev_pop(value), F.min(value), F.max(value))
    stats = np.zeros((width, 4))
    for index, *feature_stats in stats_df.collect():
        stats[index] = [stat or 0.0 for stat in feature_stats]
    mean, std, min_values, max_values = stats.T
    if not np.isfinite([min_values, max_values]).all():
        raise ValueError(
            "Cannot standardise NaN or infinite values; apply sanitize_vector first"
        )
    if not np.isfinite([mean, std]).all():
        # An extremely large value in one listing can overflow the sum of squares. Scale the values down and refit.
        scale = np.maximum(np.abs([min_values, max_values]).max(axis=0), 1.0)
        rescaled_fit = fit_scaler(
            df, Scaler(np.zeros(width), scale).apply(vector), width
        )
        mean = rescaled_fit.mean * scale
        std = rescaled_fit.deviation * scale
    is_constant = (min_values == max_values) | (std == 0)
    return Scaler(
        np.where(is_constant, min_values, mean), np.where(is_constant, 1.0, std)
    )


def standardize_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace numeric columns with their z-scores, computed over all rows."""
    values = [col(name).cast("double") for name in columns]
    scaler = fit_scaler(df, array(*values), len(columns))
    z_scores = [
        (x - mean) / std for x, mean, std in zip(values, scaler.mean, scaler.deviation)
    ]
    return df.withColumns(dict(zip(columns, z_scores)))
