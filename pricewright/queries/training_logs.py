"""Queries over gradient boosting training logs: loss curves and tree dumps."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import make_scratch_path
from pricewright.operators import importances
from pricewright.operators.early_stopping import stopping_decisions
from pricewright.plans.training import write_importances
from pricewright.sources.tables import load_table


def early_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged fit's best boosting round and the round at which early stopping triggered."""
    return stopping_decisions(load_table(spark, tables_dir, "loss_log"))


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fold-averaged split counts and gains per feature for models a and b, and write them as CSV."""
    importances_df = importances.average_importances(
        load_table(spark, tables_dir, "tree_nodes"), ["a", "b"]
    )
    return write_importances(importances_df, make_scratch_path(spark, "importances"))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's top 20 features by split count and by gain."""
    return importances.top_features(load_table(spark, tables_dir, "tree_nodes"))


def importance_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the share of each model's gain from numeric, text and image features."""
    return importances.importance_by_block(load_table(spark, tables_dir, "tree_nodes"))
