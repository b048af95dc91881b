"""Data quality profiling for delivered CSV files, based on each file's header rather than a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    floor,
    get,
    lit,
    map_from_entries,
    median,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from pricewright.execution import materialize
from pricewright.functions.numbers import coerce_numeric
from pricewright.functions.text import text_len
from pricewright.operators.profiling import numeric_aggregates
from pricewright.sources.deliveries import field_values

# A standard deviation or skewness this close to 0 is treated as floating-point error.
ZERO_TOLERANCE = 1e-9


def profile_deliveries(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its columns, null counts, price and text length statistics, and duplicate counts.

    Statistics are null for columns the file does not have. Duplicates are detected on the raw text. Records are
    parsed once and reduced to a few numbers and digests to avoid shuffling the text.
    """
    values = col("values")
    parsed_df = materialize(
        records_df.withColumn(
            "values", field_values(col("record"), col("header"))
        ).select(
            "file_name",
            "header",
            transform(values, lambda value: value.isNull()).alias("missing"),
            unhex(sha2(to_json(values), 256)).alias("digest"),
            _get_field("sample_id").alias("sample_id"),
            coerce_numeric(_get_field("price")).alias("price"),
            text_len(_get_field("catalog_content")).alias("length"),
        )
    )
    price_aggs = numeric_aggregates(col("price"))
    stats_df = parsed_df.groupBy("file_name", "header").agg(
        F.count("digest").alias("row_count"),
        when(array_contains("header", "price"), price_aggs["count"]).alias(
            "price_count"
        ),
        price_aggs["min"].alias("price_min"),
        median("price").alias("price_median"),
        *(price_aggs[name].alias(f"price_{name}") for name in ("max", "mean")),
        *(
            _snap_to_zero(price_aggs[name]).alias(f"price_{name}")
            for name in ("std", "skew")
        ),
        F.min("length").alias("catalog_len_min"),
        floor(median("length")).alias("catalog_len_median"),
    )
    report_df = stats_df.join(_count_missing(parsed_df), "file_name", "left").join(
        _count_duplicates(parsed_df), "file_name", "left"
    )
    zero = lit(0).cast("bigint")
    has_sample_id = array_contains("header", "sample_id")
    return report_df.select(
        "file_name",
        "row_count",
        col("header").alias("column_names"),
        coalesce("missing_counts", array_repeat(zero, size("header"))).alias(
            "missing_counts"
        ),
        *stats_df.columns[3:],
        coalesce("copies", zero).alias("duplicate_rows"),
        coalesce(when(has_sample_id, col("repeats")), zero).alias(
            "duplicate_sample_id"
        ),
    )


def nest_profiles(profiles_df: DataFrame) -> DataFrame:
    """Convert the output of `profile_deliveries` to nested reports. A section is null if its column is absent."""

    def build_section(prefix: str, source_col: str) -> Column:
        stat_cols = [
            name for name in profiles_df.columns if name.startswith(f"{prefix}_")
        ]
        section = struct(
            *(col(name).alias(name.removeprefix(f"{prefix}_")) for name in stat_cols)
        )
        return when(array_contains("column_names", source_col), section).alias(prefix)

    def build_missing_count_entry(name: Column) -> Column:
        return struct(
            name,
            element_at(
                "missing_counts", array_position("column_names", name).cast("int")
            ),
        )

    return profiles_df.select(
        "file_name",
        "row_count",
        col("column_names").alias("columns"),
        map_from_entries(
            transform(array_distinct("column_names"), build_missing_count_entry)
        ).alias("missing_counts"),
        build_section("price", "price"),
        build_section("catalog_len", "catalog_content"),
        "duplicate_rows",
        "duplicate_sample_id",
    )


def _get_field(name: str) -> Column:
    return get("values", (array_position("header", name) - 1).cast("int"))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def _count_missing(parsed_df: DataFrame) -> DataFrame:
    null_flags_df = parsed_df.select("file_name", posexplode("missing"))
    counts_df = null_flags_df.groupBy("file_name", "pos").agg(
        count_if("col").alias("n")
    )
    sorted_counts = sort_array(collect_list(struct("pos", "n")))
    return counts_df.groupBy("file_name").agg(
        sorted_counts["n"].alias("missing_counts")
    )


def _count_duplicates(parsed_df: DataFrame) -> DataFrame:
    versions_df = (
        parsed_df.dropna(subset="digest")
        .groupBy("file_name", "sample_id", "digest")
        .count()
    )
    count = col("count")
    per_id_df = versions_df.groupBy("file_name", "sample_id").agg(
        F.sum(when(count > 1, count)).alias("copies"),
        (F.sum(count) - 1).alias("repeats"),
    )
    return per_id_df.groupBy("file_name").agg(
        F.sum("copies").alias("copies"), F.sum("repeats").alias("repeats")
    )
