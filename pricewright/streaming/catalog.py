"""Streaming jobs for catalog ingestion, feature extraction and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pricewright.execution import repartition_if_small
from pricewright.operators.alignment import first_per_product
from pricewright.operators.listing_features import (
    NUMERIC_FEATURES,
    with_numeric_features,
)
from pricewright.operators.profiling import numeric_aggregates
from pricewright.schemas import RAW_LISTING_SCHEMA
from pricewright.sources.csv_folder import assemble_records, lines_of_files
from pricewright.sources.deliveries import parse_records
from pricewright.streaming.job import StreamJob, get_first_occurrences
from pricewright.streaming.sinks import AppendTable, UpsertTable

LINE_NUMBERS_PER_BATCH = 2**38
PRODUCT_FEATURES_SCHEMA = (
    "sample_id bigint, line_no bigint, text_len bigint, num_words bigint, num_digits bigint, "
    "ipq bigint, weight_g double, volume_ml double"
)
PROFILE_SCHEMA = (
    "row_count bigint, price_count bigint, price_min double, price_max double, price_mean double, "
    "price_std double, catalog_content_missing bigint, image_link_missing bigint, duplicate_sample_id bigint"
)


class CatalogIngest(StreamJob):
    """Appends incoming CSV files, given as `(file_name, content)` rows or from `stream_lines`, to a typed catalog.

    Each listing gets a unique `line_no`, ordered by batch, file name and position within the file.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, schema: str = RAW_LISTING_SCHEMA
    ):
        super().__init__(spark, output_dir)
        self.schema = schema
        self.table = AppendTable(
            spark,
            f"{output_dir}/catalog",
            f"file_name string, {schema}, line_no bigint",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            lines_of_files(repartition_if_small(batch_df))
            if "content" in batch_df.columns
            else batch_df
        )
        listings_df = parse_records(assemble_records(lines_df), self.schema)
        numbered_df = listings_df.withColumn(
            "line_no", col("record_no") + batch_id * LINE_NUMBERS_PER_BATCH
        )
        self.table.append(numbered_df.drop("record_no"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ProductFeatures(StreamJob):
    """Upserts the numeric features of each product's earliest listing, even if that listing arrives out of order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(
            spark, f"{output_dir}/features", PRODUCT_FEATURES_SCHEMA, first_per_product
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_numeric_features(repartition_if_small(batch_df)).select(
            "sample_id", "line_no", *NUMERIC_FEATURES
        )
        self.table.upsert(features_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CatalogProfile(StreamJob):
    """Writes the catalog's data quality metrics after every micro-batch. State holds one entry per product ID."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.history = AppendTable(spark, f"{output_dir}/counters", PROFILE_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        # Union first-seen IDs with the listings so that a single aggregation keeps all metrics consistent.
        new_ids_df = get_first_occurrences(source_df, "sample_id").toDF("new_id")
        is_listing = col("new_id").isNull()
        price_aggs = numeric_aggregates(col("price"))
        return source_df.unionByName(new_ids_df, allowMissingColumns=True).agg(
            count_if(is_listing).alias("row_count"),
            *(
                price_aggs[stat].alias(f"price_{stat}")
                for stat in ("count", "min", "max", "mean", "std")
            ),
            count_if(is_listing & col("catalog_content").isNull()).alias(
                "catalog_content_missing"
            ),
            count_if(is_listing & col("image_link").isNull()).alias(
                "image_link_missing"
            ),
            (count("sample_id") - count("new_id")).alias("duplicate_sample_id"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.history.read(self.history.batch_ids()[-1:])
