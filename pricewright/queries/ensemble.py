"""Queries that evaluate, blend and calibrate logged model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.execution import run_concurrently, materialize, make_scratch_path
from pricewright.operators import blending, evaluation
from pricewright.operators.calibration import fit_compact_curve
from pricewright.operators.shift import compute_price_shift
from pricewright.plans.ensemble import (
    Ensemble,
    price_held_out,
    write_oof_predictions,
    write_prices,
    write_test_predictions,
)
from pricewright.sources.tables import load_table


def cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's out-of-fold SMAPE per fold and overall (reported as fold -1)."""
    return evaluation.cv_scores(_load_distinct_oof(spark, tables))


def average_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Average each model's log-scale predictions across folds for each test product."""
    return blending.average_fold_predictions(load_table(spark, tables, "test_scores"))


def blend_log_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the two boosting models' predicted prices and the price from their mean log-scale prediction."""
    blended_df = blending.blend_log_mean(_load_distinct_oof(spark, tables), ["a", "b"])
    return blended_df.select("sample_id", "log_ens", "price_a", "price_b", "price_ens")


def blend_weight_search(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search the blend weights, save the best blend, and return each candidate's out-of-fold SMAPE."""
    search_result = blending.search_blend_weights(_load_complete_oof(spark, tables))
    search_result.best.save(spark, make_scratch_path(spark, "blend"))
    return search_result.to_frame(spark)


def blend_test_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Write the test set prices predicted by the best blend."""
    return write_prices(
        materialize(_blend_test_predictions(spark, tables)),
        make_scratch_path(spark, "prices"),
    )


def calibrate_oof_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Write each out-of-fold product's true, blended and calibrated price."""
    oof_df = materialize(_load_complete_oof(spark, tables))
    return write_oof_predictions(
        Ensemble.fit(oof_df).price(oof_df), make_scratch_path(spark, "prices")
    )


def calibrate_test_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Write the blended and calibrated test predictions, along with the calibrated price list."""
    output_dir = make_scratch_path(spark, "prices")
    ensemble = Ensemble.fit(materialize(_load_complete_oof(spark, tables)))
    prices_df = materialize(ensemble.price(average_fold_predictions(spark, tables)))
    predictions_df, _ = run_concurrently(
        spark,
        lambda: write_test_predictions(prices_df, output_dir),
        lambda: write_prices(prices_df, output_dir, calibrated=True),
    )
    return predictions_df


def approx_calibration_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a calibration curve of at most 1,000 knots."""
    curve = fit_compact_curve(_blend_oof_predictions(spark, tables))
    curve.save(spark, make_scratch_path(spark, "calibration"))
    return curve.to_frame(spark)


def ensemble_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute SMAPE for the individual models, the blend and the calibrated blend on the same rows."""
    oof_df = materialize(_load_complete_oof(spark, tables))
    return evaluation.scorecard(Ensemble.fit(oof_df).price(oof_df))


def held_out_ensemble_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute SMAPE for the blend and the calibrated blend per held-out fold and overall (reported as fold -1)."""
    prices_df = price_held_out(materialize(_load_complete_oof(spark, tables)))
    return evaluation.score_prices(
        prices_df, {"blend": col("price_ens"), "calibrated": col("price_ens_cal")}
    )


def predicted_vs_true_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Count out-of-fold products by true and blended price bucket, using log2 buckets."""
    return evaluation.predicted_vs_true(_blend_oof_predictions(spark, tables))


def error_by_price_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the blend's error and bias per price bin."""
    return evaluation.error_by_price_bin(_blend_oof_predictions(spark, tables))


def predicted_price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the histograms of predicted test prices and true out-of-fold prices as a sanity check."""
    predicted_df = _blend_test_predictions(spark, tables).select(
        col("price_ens").alias("price")
    )
    return evaluation.price_histogram(
        predicted_df,
        _load_distinct_oof(spark, tables).select(col("price_true").alias("price")),
    )


def oof_to_test_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure distribution shift between test predictions and the OOF ones used to fit the blend and calibration."""
    oof_df = materialize(_load_complete_oof(spark, tables))
    return compute_price_shift(
        oof_df,
        average_fold_predictions(spark, tables),
        blending.search_blend_weights(oof_df).best,
    )


def _load_distinct_oof(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "oof_scores").distinct()


def _load_complete_oof(spark: SparkSession, tables: str) -> DataFrame:
    return blending.filter_complete_scores(load_table(spark, tables, "oof_scores"))


def _blend_oof_predictions(spark: SparkSession, tables: str) -> DataFrame:
    oof_df = materialize(_load_complete_oof(spark, tables))
    return oof_df.withColumn(
        "price_ens", blending.search_blend_weights(oof_df).best.price()
    )


def _blend_test_predictions(spark: SparkSession, tables: str) -> DataFrame:
    blend = blending.search_blend_weights(_load_complete_oof(spark, tables)).best
    return average_fold_predictions(spark, tables).select(
        "sample_id", blend.price().alias("price_ens")
    )
