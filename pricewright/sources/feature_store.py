"""Persistence for a keyed feature matrix and its feature names."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import run_concurrently
from pricewright.sources import storage
from pricewright.sources.tables import load_state, read_table, save_state, save_table
from pricewright.sources.versions import require_complete_save, saving_together


@dataclass(frozen=True)
class FeatureMatrix:
    """`rows` holds the key columns and a `features` array column; `names` lists the feature names in array order."""

    rows: DataFrame
    names: list[str]

    def save(self, path: str) -> "FeatureMatrix":
        """Write a new version of the rows and feature names, and return a matrix backed by the saved data."""
        spark = self.rows.sparkSession
        with saving_together(spark, path, "feature matrix"):
            saved_df, _ = run_concurrently(
                spark,
                lambda: save_table(self.rows, f"{path}/matrix"),
                lambda: save_state(
                    spark, f"{path}/names", feature=pa.array(self.names, pa.string())
                ),
            )
        return FeatureMatrix(saved_df, self.names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureMatrix":
        """Load a saved matrix, raising if its rows or feature names are missing or inconsistent."""
        require_complete_save(spark, path, "feature matrix")
        matrix_df = read_table(spark, f"{path}/matrix", "feature matrix")
        storage.require_exists(spark, f"{path}/names", "feature names")
        names = load_state(spark, f"{path}/names")["feature"].to_pylist()
        for row in matrix_df.select("features").dropna().take(1):
            if len(row.features) != len(names):
                raise ValueError(
                    f"{path} has {len(names)} names for {len(row.features)} features"
                )
        return cls(matrix_df, names)
