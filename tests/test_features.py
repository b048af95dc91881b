"""Tests for feature vector alignment, scaling, dimensionality reduction, fusion and storage."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricewright.operators import alignment
from pricewright.operators.scaling import Scaler, fit_scaler
from pricewright.queries.text import numeric_features
from pricewright.schemas import TABLE_SCHEMAS
from pricewright.sources.feature_store import FeatureMatrix
from tests.helpers import NAN, collect_matrix, collect_sorted_rows


@pytest.fixture
def listings(spark):
    rows = [
        ("train", 7, 1),
        ("train", 30, 2),
        ("train", 9, 1),
        ("test", 2, 3),
        ("test", 4, 2),
    ]
    return spark.createDataFrame(rows, "split string, line_no bigint, sample_id bigint")


@pytest.fixture
def image_vectors(spark):
    rows = [
        (1, 1, [1.0, 0.0]),
        (5, 1, [0.0, 2.0]),
        (6, 1, [NAN, 1.0]),
        (7, 1, [1.0]),
        (8, 2, [0.0, 0.0]),
    ]
    return spark.createDataFrame(
        [*rows, (3, None, None), (9, 4, [1.0, 1.0])], TABLE_SCHEMAS["image_vectors"]
    )


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix)), "line_no bigint, features array<double>"
    )


def reference_pca_scores(matrix: np.ndarray, n_components: int) -> np.ndarray:
    centred = matrix - matrix.mean(axis=0)
    principal_axes = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return (
        centred
        @ np.array([axis * np.sign(max(axis, key=abs)) for axis in principal_axes]).T
    )


def test_attach_embeddings_uses_latest_valid_vector(listings, image_vectors):
    joined_df = alignment.attach_embeddings(listings, image_vectors, 2)
    assert collect_sorted_rows(
        joined_df, "sample_id", "has_image", "vector_no", "image_vec"
    ) == [
        *[(1, True, 5, [0, 1])] * 2,
        *[(2, False, None, [0, 0])] * 2,
        (3, False, None, [0, 0]),
    ]
    assert collect_sorted_rows(alignment.find_missing_embeddings(joined_df)) == [
        ("test", 0, 3),
        ("test", 1, 2),
        ("train", 2, 2),
    ]


def test_align_by_position_zero_fills_unmatched_test_rows(listings, image_vectors):
    aligned_df = alignment.align_by_position(
        listings, image_vectors.filter("vector_no IN (1, 3, 5, 9)"), 2
    )
    assert collect_sorted_rows(
        aligned_df, "row_position", "line_no", "vector_no", "vec"
    ) == [
        (0, 7, 1, [1, 0]),
        (1, 9, 3, [0, 0]),
        (2, 30, 5, [0, 2]),
        (3, 2, 9, [1, 1]),
        (4, 4, None, [0, 0]),
    ]


def test_align_features_rejects_duplicate_ids(spark, listings):
    features_df = spark.createDataFrame(
        [(1, None), (2, 5.0), (2, 6.0)], "sample_id bigint, weight_g double"
    )
    with pytest.raises(ValueError, match="2 rows for sample_id 2"):
        alignment.align_features(listings, features_df)
    aligned_df = alignment.align_features(listings, features_df.limit(2))
    assert set(collect_sorted_rows(aligned_df, "sample_id", "found", "weight_g")) == {
        (1, True, 0),
        (2, True, 5),
        (3, False, 0),
    }


def test_feature_rows_are_validated_against_train_and_test_catalogs(
    listings, image_vectors
):
    assert collect_sorted_rows(
        alignment.check_feature_rows(listings, image_vectors)
    ) == [(3, 2, 7, False, 1, 1, 1, 1)]
    with pytest.raises(ValueError, match="'feature_rows': 7"):
        alignment.check_feature_rows(listings, image_vectors, strict=True)
    assert (
        alignment.check_feature_rows(listings, listings, strict=True)
        .first()
        .counts_match
    )


def test_scaler_preserves_nulls_zeroes_constant_features_and_avoids_overflow(
    spark, tmp_path
):
    vectors_df = create_vectors_df(
        spark,
        [[1.0, 0.1, None, 1e200], [3.0, 0.1, None, -1e200], [None, 0.1, None, None]],
    )
    fit_scaler(vectors_df, col("features"), 4).save(spark, str(tmp_path))
    scaled_df = vectors_df.withColumn(
        "features", Scaler.load(spark, str(tmp_path)).apply(col("features"))
    )
    np.testing.assert_allclose(
        collect_matrix(scaled_df, "features"),
        [[-1, 0, NAN, 1], [1, 0, NAN, -1], [NAN, 0, NAN, NAN]],
    )
    with pytest.raises(ValueError, match="sanitize_vector"):
        fit_scaler(create_vectors_df(spark, [[NAN]]), col("features"), 1)


@pytest.mark.parametrize("part", ["matrix", "names"])
def test_feature_matrix_load_requires_matrix_and_names(spark, tmp_path, part):
    for values in ([[0.0], [0.0]], [[1.5]]):
        FeatureMatrix(create_vectors_df(spark, values), ["size"]).save(str(tmp_path))
    assert collect_sorted_rows(FeatureMatrix.load(spark, str(tmp_path)).rows) == [
        (0, [1.5])
    ]
    (tmp_path / part).rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match=f"feature {part}"):
        FeatureMatrix.load(spark, str(tmp_path))
