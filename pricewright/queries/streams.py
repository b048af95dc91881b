"""Streaming jobs, each run over all data currently available in the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import make_scratch_path, repartition_if_small
from pricewright.operators.encoders import GridEncoder
from pricewright.plans.linear_pricing import LinearPricer, train_linear_pricer
from pricewright.queries.inputs import (
    image_vectors,
    build_replay_transport,
    load_training_catalog,
)
from pricewright.schemas import IMAGE_VECTOR_DIM
from pricewright.sources.tables import stream_table
from pricewright.streaming.catalog import CatalogIngest, CatalogProfile, ProductFeatures
from pricewright.streaming.models import EarlyStopping, PriceScoring
from pricewright.streaming.pictures import LinkFetch, ImageEmbeddings


def stream_catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest incoming CSV files and return the typed catalog."""
    job = CatalogIngest(spark, make_scratch_path(spark, "catalog-stream"))
    return job.catch_up(stream_table(spark, tables_dir, "catalog_files")).drop(
        "line_no"
    )


def stream_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert numeric features as listings arrive and return one row per product."""
    job = ProductFeatures(spark, make_scratch_path(spark, "feature-stream"))
    return job.catch_up(stream_table(spark, tables_dir, "catalog_train"))


def stream_catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data quality metrics after processing all available listings."""
    job = CatalogProfile(spark, make_scratch_path(spark, "profile-stream"))
    return job.catch_up(stream_table(spark, tables_dir, "catalog_train"))


def stream_link_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch each image URL when it first appears in a listing and return the fetch results."""
    job = LinkFetch(
        spark,
        make_scratch_path(spark, "link-stream"),
        build_replay_transport(spark, tables_dir),
    )
    return job.catch_up(stream_table(spark, tables_dir, "catalog_train")).drop("body")


def stream_image_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed incoming images with the grid encoder and return the embedding of each product's latest image."""
    job = ImageEmbeddings(
        spark, make_scratch_path(spark, "picture-stream"), GridEncoder()
    )
    return job.catch_up(stream_table(spark, tables_dir, "image_files"))


def stream_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each fit's best round and early stopping decision as its losses are logged."""
    job = EarlyStopping(spark, make_scratch_path(spark, "loss-stream"))
    return job.catch_up(stream_table(spark, tables_dir, "loss_log"))


def stream_price_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the linear pricing model, then use it to score test listings as they arrive."""
    output_dir = make_scratch_path(spark, "price-stream")
    vectors_df = image_vectors(spark, tables_dir)
    train_linear_pricer(
        repartition_if_small(load_training_catalog(spark, tables_dir)),
        vectors_df,
        IMAGE_VECTOR_DIM,
        f"{output_dir}/pricer",
    )
    job = PriceScoring(
        spark, output_dir, LinearPricer.load(spark, f"{output_dir}/pricer"), vectors_df
    )
    return job.catch_up(stream_table(spark, tables_dir, "catalog_test"))
