"""DataFrame helpers shared by the corpus operators."""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from pricewright.execution import materialize
from pricewright.functions.vectors import literal_array
from pricewright.operators.ranking import BUCKET_COL, compute_bucket_offsets

ROW_COL = "row"
ROW_KEY_COLS = ["key_id", "key_hash"]
MAX_BROADCAST_ROWS = 1_000_000
# Stride of `monotonically_increasing_id` between consecutive partitions.
IDS_PER_PARTITION = 1 << 33
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4_000_000


def text_or_empty() -> Column:
    """Return the `text` column, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY_COLS` columns, which are never null and match only for rows with the same id and text."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(doc_id(), text_or_empty()).alias("key_hash"),
    ]


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. Pure ASCII strings use the much faster built-in `lower`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def wrap_row() -> Column:
    """Pack all input columns into the `ROW_COL` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias(ROW_COL)


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns packed by `wrap_row`, followed by `extra_cols`, which replace any of the same name."""
    original_cols = [
        name
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(ROW_COL)[name].alias(name) for name in original_cols), *extra_cols
    )


def create_broadcast_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a broadcast DataFrame from a small list of configuration rows."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that the session sends to Python workers. Longer texts are not split.

    Spark's default is 64 MB. Each task holds several off-heap copies of a batch, and executors do not release all
    of that memory.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > MAX_BATCH_BYTES
    ):
        spark.conf.set(ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files immediately instead of waiting for garbage collection.

    The result also has no partitioning that a join could reuse. Both sides of a join with it then come directly
    from a shuffle, which adaptive query execution requires to split a skewed key across tasks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        # Build a new plan, because the setting is read when a plan is created.
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_global_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Checkpoint `df` and add `place`, a zero-based global index sorted by `order_by`, which must have no ties.

    Each task numbers one range partition, so rows that share leading sort keys do not cause skew. Only the
    row count of each partition is collected to the driver.
    """
    index_cols = {
        BUCKET_COL: spark_partition_id(),
        "place": monotonically_increasing_id() % IDS_PER_PARTITION,
    }
    sorted_df = checkpoint_and_cleanup(df.orderBy(*order_by).withColumns(index_cols))
    offset = literal_array(compute_bucket_offsets(sorted_df), "bigint")[col(BUCKET_COL)]
    return sorted_df.withColumn("place", offset + col("place")).drop(BUCKET_COL)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow numeric DataFrame and broadcast it if it has at most `MAX_BROADCAST_ROWS` rows."""
    df = checkpoint_and_cleanup(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
