"""Queries that list, decode, preprocess and embed the stored product images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from pricewright.execution import make_scratch_path, repartition_if_small
from pricewright.operators.encoders import GridEncoder
from pricewright.operators.pictures import (
    SIDE,
    map_tensors,
    product_pictures,
    with_channel_means,
)
from pricewright.plans.picture_embedding import embed_stored_pictures
from pricewright.sources.picture_decoder import decode_pictures
from pricewright.sources.picture_store import PictureTable
from pricewright.sources.tables import load_table, table_path


def list_image_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the product image files with the product ID parsed from each file name and the size in bytes."""
    images_df = product_pictures(load_table(spark, tables, "image_files"))
    return images_df.select(
        "file_name",
        "sample_id",
        octet_length("content").cast("bigint").alias("n_bytes"),
    )


def decode_images(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product image's dimensions and channel means, and whether a black placeholder replaced it."""
    return with_channel_means(decode_pictures(_load_image_files(spark, tables)))


def preprocess_images(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each image's encoder input tensor by its element count and quadrant means."""
    decoded_df = decode_pictures(_load_image_files(spark, tables), max_side=SIDE)
    summary_df = map_tensors(decoded_df, _size_and_quadrant_means, "summary")
    return summary_df.select(
        "file_path",
        "is_placeholder",
        col("summary")[0].cast("int").alias("n_values"),
        F.slice("summary", 2, 12).cast("array<double>").alias("quadrant_means"),
    )


def embed_product_images(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each product's latest image as an L2-normalized vector, using the grid encoder (no learned weights)."""
    store = PictureTable(spark, table_path(tables, "image_files"))
    return embed_stored_pictures(
        store, make_scratch_path(spark, "image-vectors"), GridEncoder()
    )


def _load_image_files(spark: SparkSession, tables: str) -> DataFrame:
    images_df = product_pictures(load_table(spark, tables, "image_files"))
    return repartition_if_small(images_df.select("file_path", "content"))


def _size_and_quadrant_means(tensors: np.ndarray) -> np.ndarray:
    return np.insert(GridEncoder(cells=2)(tensors), 0, tensors[0].size, axis=1)
