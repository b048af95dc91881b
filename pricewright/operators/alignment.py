"""Join catalogs with feature tables and validate that their rows align."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    mode,
    size,
    when,
)

from pricewright.execution import run_concurrently
from pricewright.functions.vectors import (
    constant_vector,
    is_finite_nonzero,
    l2_normalize,
)
from pricewright.operators.lookup import lookup
from pricewright.operators.ranking import with_position
from pricewright.schemas import LISTING_ID_COLUMNS

SPLITS = ("train", "test")


def union_splits(train: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """Union the train and test catalogs and add a `split` column. Missing columns are filled with null."""
    labeled_train = train.select(lit("train").alias("split"), "*")
    if test is None:
        return labeled_train
    return labeled_train.unionByName(
        test.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def filter_split(listings: DataFrame, split: str) -> DataFrame:
    """Return the listings in the given split."""
    return listings.filter(col("split") == split)


def first_per_product(listings: DataFrame) -> DataFrame:
    """Deduplicate by `sample_id`, keeping the row with the lowest `line_no`."""
    agg_exprs = [
        min_by(name, "line_no").alias(name)
        for name in listings.drop("sample_id").columns
    ]
    return listings.groupBy("sample_id").agg(*agg_exprs)


def align_features(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Left join numeric features on `sample_id`, adding a `found` flag and filling missing values with 0.

    Raises ValueError on duplicate ids in `features`, because the join would duplicate listings.
    """
    duplicate = (
        features.groupBy("sample_id").count().filter(col("count") > 1).dropna().first()
    )
    if duplicate:
        raise ValueError(
            f"The feature table has {duplicate['count']} rows for sample_id {duplicate.sample_id}"
        )
    joined_df = lookup(
        listings,
        features.withColumn("found", lit(True)),
        "sample_id",
        spread_by="line_no",
    )
    return joined_df.fillna(
        {"found": False} | dict.fromkeys(features.drop("sample_id").columns, 0)
    )


def filter_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Keep rows whose `vec` has `dim` elements, all finite and not all zero."""
    return vectors.filter(_is_valid_vector(dim))


def most_common_width(vectors: DataFrame) -> int:
    """Return the most common length among non-empty `vec` values, or 1 if there are none."""
    return (
        vectors.filter(size("vec") > 0)
        .agg(mode(size("vec"), deterministic=True))
        .first()[0]
        or 1
    )


def get_latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return the most recently written `vector_no` and `vec` for each `sample_id`."""
    per_product = vectors.dropna(subset="sample_id").groupBy("sample_id")
    return per_product.agg(
        F.max("vector_no").alias("vector_no"), max_by("vec", "vector_no").alias("vec")
    )


def attach_latest_vectors(listings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join each product's latest `vector_no` and `vec`; both are null if it has no vector."""
    return lookup(
        listings, get_latest_vectors(vectors), "sample_id", spread_by="line_no"
    )


def attach_embeddings(listings: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Add `has_image`, `vector_no` and `image_vec`: the latest valid vector, L2-normalized, or zeros if none."""
    joined_df = attach_latest_vectors(listings, filter_valid_vectors(vectors, dim))
    image_vec = coalesce(l2_normalize(col("vec")), constant_vector(dim))
    return joined_df.withColumns(
        {"has_image": col("vector_no").isNotNull(), "image_vec": image_vec}
    ).drop("vec")


def find_missing_embeddings(listings: DataFrame) -> DataFrame:
    """Return `(split, row_position, sample_id)` where `has_image` is false. Positions are relative to each split."""
    train, test = _index_splits(listings.select(*LISTING_ID_COLUMNS, "has_image"))
    return (
        train.unionByName(test)
        .filter(~col("has_image"))
        .select("split", "row_position", "sample_id")
    )


def align_by_position(listings: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Join listings to vectors by row position, training rows first. Use this for embeddings saved without ids.

    Extra vectors are dropped, and listings beyond the last vector get a zero vector.
    """
    (train, test), n_train, indexed_vectors = run_concurrently(
        listings.sparkSession,
        lambda: _index_splits(listings),
        filter_split(listings, "train").count,
        lambda: with_position(vectors.select("vector_no", "vec"), "vector_no"),
    )
    indexed_listings = train.unionByName(
        test.withColumn("row_position", col("row_position") + n_train)
    )
    joined_df = indexed_listings.join(indexed_vectors, "row_position", "left")
    return joined_df.withColumn(
        "vec",
        coalesce("vec", constant_vector(dim).cast(vectors.schema["vec"].dataType)),
    )


def attach_embeddings_by_position(
    listings: DataFrame, vectors: DataFrame, dim: int
) -> DataFrame:
    """Like `attach_embeddings`, but join using `align_by_position`. Invalid vectors do not shift later positions."""
    aligned_df = align_by_position(listings, vectors, dim).drop("row_position")
    flagged_df = aligned_df.withColumn(
        "has_image", _is_valid_vector(dim).eqNullSafe(True)
    )
    image_vec = when(col("has_image"), l2_normalize(col("vec"))).otherwise(
        constant_vector(dim)
    )
    return flagged_df.withColumn("image_vec", image_vec).drop("vec")


def check_feature_rows(
    listings: DataFrame, features: DataFrame, strict: bool = False
) -> DataFrame:
    """Return a one-row report reconciling a feature table with both catalogs by row count and product id.

    With `strict`, mismatched counts or unmatched ids raise a ValueError that includes the full report.
    """
    ids_df = listings.select("sample_id", "split").unionByName(
        features.select("sample_id", lit("feature").alias("split"))
    )
    counts = [
        count_if(col("split") == source).alias(source)
        for source in (*SPLITS, "feature")
    ]
    n_listings = col("train") + col("test")
    n_feature_rows = col("feature")
    has_id = col("sample_id").isNotNull()
    report = (
        ids_df.groupBy("sample_id")
        .agg(*counts)
        .agg(
            F.sum("train").alias("train_rows"),
            F.sum("test").alias("test_rows"),
            F.sum(n_feature_rows).alias("feature_rows"),
            F.sum(n_feature_rows).eqNullSafe(F.sum(n_listings)).alias("counts_match"),
            count_if(n_feature_rows == 0).alias("ids_without_features"),
            count_if(has_id & (n_listings == 0)).alias("stray_ids"),
            count_if(has_id & (n_feature_rows > 1)).alias("repeated_ids"),
            F.sum(when(~has_id, n_feature_rows)).alias("null_id_rows"),
        )
        .fillna(0)
    )
    if strict:
        stats = report.first()
        if (
            not stats.counts_match
            or stats.ids_without_features
            or stats.stray_ids
            or stats.null_id_rows
        ):
            raise ValueError(
                f"The feature table does not match the catalogs: {stats.asDict()}"
            )
    return report


def validate_matrix_keys(listings: DataFrame, matrix_rows: DataFrame) -> None:
    """Raise ValueError unless a keyed matrix has exactly one row per listing and no extra rows."""
    keys_df = listings.select(*LISTING_ID_COLUMNS, lit(-1).alias("surplus"))
    keys_df = keys_df.unionByName(
        matrix_rows.select(*LISTING_ID_COLUMNS, lit(1).alias("surplus"))
    )
    diff_df = keys_df.groupBy(*LISTING_ID_COLUMNS).agg(
        F.sum("surplus").alias("surplus")
    )
    n_missing, n_extra = diff_df.agg(
        count_if(col("surplus") < 0), count_if(col("surplus") > 0)
    ).first()
    if n_missing or n_extra:
        raise ValueError(
            f"The features do not match the catalogs: {n_missing} listings lack a row, {n_extra} rows stray"
        )


def _is_valid_vector(dim: int) -> Column:
    return (size("vec") == dim) & is_finite_nonzero(col("vec"))


def _index_splits(listings: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        listings.sparkSession,
        lambda: with_position(filter_split(listings, "train"), "line_no"),
        lambda: with_position(filter_split(listings, "test"), "line_no"),
    )
