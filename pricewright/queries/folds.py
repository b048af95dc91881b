"""Queries for price binning, cross-validation folds and out-of-fold brand target encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.functions.numbers import training_price
from pricewright.operators import folds
from pricewright.operators.bins import equal_width_bins, quantile_bins
from pricewright.operators.evaluation import smape_by_fold
from pricewright.operators.target_encoding import oof_target_encode
from pricewright.queries.inputs import load_training_catalog


def price_quantile_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges and row counts of five quantile bins of the training prices."""
    prices_df = _load_training_prices(spark, tables)
    return quantile_bins(prices_df, col("price")).histogram(prices_df, col("price"))


def price_equal_width_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges and row counts of five equal-width bins of the training prices."""
    prices_df = _load_training_prices(spark, tables)
    return equal_width_bins(prices_df, col("price")).histogram(prices_df, col("price"))


def approx_price_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training listing a price bin using approximate quantiles, which need one pass and no sort."""
    prices_df = _load_training_prices(spark, tables)
    return prices_df.withColumn(
        "price_bin",
        quantile_bins(prices_df, col("price"), exact=False).assign(col("price")),
    )


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Return each training listing's log price, price bin and random fold, stratified by price bin."""
    return folds.assign_stratified_folds(_load_training_prices(spark, tables)).drop(
        "price"
    )


def plain_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training listing a random fold, without stratification."""
    return folds.assign_random_folds(
        load_training_catalog(spark, tables).select("line_no", "sample_id")
    )


def fold_split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each fold's training and validation splits when folds are assigned by product ID."""
    return folds.summarize_folds(
        folds.assign_product_folds(load_training_catalog(spark, tables))
    )


def brand_target_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Target-encode each training listing's brand as that brand's mean price in the other folds."""
    encoded_df = _target_encode_brands(spark, tables)
    return encoded_df.select(
        "line_no", "sample_id", "fold", "brand_mean", "brand_enc", "is_fallback"
    )


def brand_only_smape(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the SMAPE of a brand-only baseline per fold and overall (reported as fold -1)."""
    return smape_by_fold(
        _target_encode_brands(spark, tables),
        training_price(col("price")),
        col("brand_mean"),
    )


def _load_training_prices(spark: SparkSession, tables: str) -> DataFrame:
    price = training_price(col("price")).alias("price")
    return load_training_catalog(spark, tables).select("line_no", "sample_id", price)


def _target_encode_brands(spark: SparkSession, tables: str) -> DataFrame:
    return oof_target_encode(
        folds.assign_product_folds(load_training_catalog(spark, tables))
    )
