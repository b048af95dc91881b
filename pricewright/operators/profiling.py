"""Data quality statistics for a catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    median,
    percentile_approx,
    posexplode,
    sha2,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    unhex,
    when,
    xxhash64,
)

from pricewright.execution import coalesce_splits
from pricewright.functions.links import url_basename
from pricewright.functions.numbers import finite_or_default
from pricewright.functions.text import text_len
from pricewright.operators.quantiles import SKETCH_ACCURACY, exact_median
from pricewright.sources.feature_store import FeatureMatrix

# Distinct counts use 2**14 HyperLogLog registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: finite_or_default(col(name)) for name in float_cols})


def null_counts(df: DataFrame) -> DataFrame:
    """Compute `(column_name, n_rows, n_missing)` per column in one pass. Empty strings do not count as missing."""
    column_aggs = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_missing"),
        )
        for name in df.columns
    ]
    return (
        replace_non_finite_with_null(df)
        .agg(array(*column_aggs).alias("columns"))
        .select(inline("columns"))
    )


def numeric_aggregates(value: Column) -> dict[str, Column]:
    """Return count, min, max, mean, sample standard deviation and bias-corrected skewness over the finite values."""
    value = finite_or_default(value)
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    skew = skewness(value) * sqrt(count * (count - 1.0)) / (count - 2)
    return {
        "count": count,
        "min": min_value,
        "max": max_value,
        "mean": avg(value),
        "std": stddev_samp(value),
        "skew": when(count >= 3, when(min_value == max_value, 0.0).otherwise(skew)),
    }


def length_aggregates(text: Column) -> dict[str, Column]:
    """Return aggregates for the minimum and median length of non-null text, with the median rounded down.

    Spark's exact median keeps one counter per distinct value. Its state stays small here because n distinct
    lengths require at least n * (n - 1) / 2 characters of text.
    """
    return {"min": F.min(text_len(text)), "median": floor(median(text_len(text)))}


def scalar_statistics(catalog_df: DataFrame) -> dict:
    """Compute the row count, `missing_counts`, and price and text length statistics in one aggregation."""
    aggs_by_prefix = {}
    if "price" in catalog_df.columns:
        aggs_by_prefix["price"] = numeric_aggregates(col("price"))
    if "catalog_content" in catalog_df.columns:
        aggs_by_prefix["catalog_len"] = length_aggregates(col("catalog_content"))
    missing_counts = struct(
        *(count_if(col(name).isNull()).alias(name) for name in catalog_df.columns)
    )
    summary_df = coalesce_splits(replace_non_finite_with_null(catalog_df)).agg(
        F.count("*").alias("row_count"),
        missing_counts.alias("missing_counts"),
        *(
            agg.alias(f"{prefix}_{name}")
            for prefix, aggs in aggs_by_prefix.items()
            for name, agg in aggs.items()
        ),
    )
    return summary_df.first().asDict(recursive=True)


def count_versions(listings_df: DataFrame, row_key: str = "line_no") -> DataFrame:
    """Return one row per distinct listing, ignoring `row_key`, with its `copies` and `first_line_no`.

    Text columns are replaced with their SHA-256 digests first to avoid shuffling the catalog text.
    """
    text_cols = [
        name
        for name, data_type in listings_df.dtypes
        if data_type == "string" and name != "sample_id"
    ]
    hashed_df = replace_non_finite_with_null(listings_df).withColumns(
        {name: unhex(sha2(name, 256)) for name in text_cols}
    )
    by_version = hashed_df.groupBy(listings_df.drop(row_key).columns)
    return by_version.agg(
        F.count("*").alias("copies"), F.min(row_key).alias("first_line_no")
    )


def find_duplicate_listings(listings_df: DataFrame) -> DataFrame:
    """Return product IDs that have multiple rows, with their counts of distinct versions and exact duplicates."""
    by_product = count_versions(listings_df).groupBy("sample_id")
    return by_product.agg(
        F.sum("copies").alias("n_rows"),
        F.min("first_line_no").alias("first_line_no"),
        F.count("*").alias("n_versions"),
        F.sum(when(col("copies") > 1, col("copies")).otherwise(0)).alias("n_identical"),
    ).filter(col("n_rows") > 1)


def duplicate_counts(listings_df: DataFrame) -> dict[str, int]:
    """Count the rows that have an exact duplicate, and the occurrences of each product ID after its first."""
    if "sample_id" in listings_df.columns:
        totals_df = find_duplicate_listings(listings_df).agg(
            F.sum("n_identical"), F.sum(col("n_rows") - 1)
        )
    else:
        totals_df = (
            count_versions(listings_df)
            .filter(col("copies") > 1)
            .agg(F.sum("copies"), lit(0))
        )
    n_duplicate_rows, n_duplicate_ids = totals_df.first()
    return {
        "duplicate_rows": n_duplicate_rows or 0,
        "duplicate_sample_id": n_duplicate_ids or 0,
    }


def approximate_profile(listings_df: DataFrame) -> DataFrame:
    """Estimate medians and distinct counts with fixed-size sketches, in one pass and without shuffling input rows."""

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5, SKETCH_ACCURACY)

    def approx_distinct(value: Column) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))

    return coalesce_splits(listings_df).agg(
        F.count("*").alias("row_count"),
        approx_median(finite_or_default(col("price"))).alias("price_median"),
        approx_median(text_len(col("catalog_content"))).alias("catalog_len_median"),
        approx_distinct(col("sample_id")).alias("distinct_ids"),
        approx_distinct(col("image_link")).alias("distinct_links"),
        approx_distinct(url_basename(col("image_link"))).alias("distinct_file_names"),
    )


def profile_features(matrix: FeatureMatrix) -> DataFrame:
    """Compute the count, min, max and mean of each feature's finite values, and the count of its other values."""
    value = finite_or_default(col("col").cast("double"))
    stats_df = (
        matrix.rows.select(posexplode("features"))
        .groupBy("pos")
        .agg(
            F.count(value).alias("n_finite"),
            count_if(value.isNull()).alias("n_other"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
    )
    names_df = matrix.rows.sparkSession.tvf.posexplode(lit(matrix.names)).toDF(
        "pos", "feature"
    )
    return names_df.join(stats_df, "pos", "left").fillna(0, ["n_finite", "n_other"])
