"""Input table loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.alignment import union_splits
from pricewright.operators.tfidf import collect_stop_words
from pricewright.sources.tables import load_table
from pricewright.sources.transports import ReplayTransport


def load_training_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Load the training listings, which include prices."""
    return load_table(spark, tables, "catalog_train")


def load_combined_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Load the union of the training and test listings, tagged with a `split` column."""
    return union_splits(
        load_training_catalog(spark, tables), load_table(spark, tables, "catalog_test")
    )


def image_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Load the image embeddings produced by an external encoder."""
    return load_table(spark, tables, "image_vectors")


def stop_words(spark: SparkSession, tables: str) -> tuple[str, ...]:
    """Load the stop words that the second text embedding filters out."""
    return collect_stop_words(load_table(spark, tables, "stop_words"))


def build_replay_transport(
    spark: SparkSession, tables: str, attempt: int = 1
) -> ReplayTransport:
    """Build a transport that replays responses from the `link_replies` table instead of using the network."""
    return ReplayTransport(load_table(spark, tables, "link_replies"), attempt)
