"""Global row numbering and top-k selection without an unpartitioned window.

Rows are split into ordered buckets, numbered within each bucket in parallel, and offset by the total size of
the preceding buckets. Only the bucket boundaries and sizes are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from pricewright.execution import materialize, task_count
from pricewright.functions.vectors import literal_array

BUCKET_COL = "_bucket"
# Buckets are hash-partitioned across tasks, so the load is only balanced with several buckets per task.
BUCKETS_PER_TASK = 8
KEYS_PER_BUCKET = 16
MAX_MERGED_ROWS = 5_000_000


def with_range_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add `BUCKET_COL` by splitting the non-null, numeric `key_col` into ascending ranges with similar row counts.

    As in Spark's own sort, boundaries come from a small sample of keys. They affect load balance, never the result.
    """
    keys_df = df.select(col(key_col).cast("double"))
    sample_size = KEYS_PER_BUCKET * BUCKETS_PER_TASK * task_count(df.sparkSession)
    sampled_keys = sorted(
        keys_df.sample(sample_size / max(keys_df.count(), sample_size), seed=0)
        .toArrow()[0]
        .to_pylist()
    )
    splits = sorted({-math.inf, 0.0, *sampled_keys[::KEYS_PER_BUCKET], math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol=BUCKET_COL
    ).transform(df)
    return bucketed_df.withColumn(BUCKET_COL, col(BUCKET_COL).cast("int"))


def compute_bucket_offsets(df: DataFrame) -> list[int]:
    """Return the starting row offset of each bucket in `BUCKET_COL`, followed by the total row count."""
    sizes = dict(df.groupBy(BUCKET_COL).count().collect())
    return list(
        accumulate(
            (sizes.get(bucket, 0) for bucket in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Replace `BUCKET_COL` with `output_col`, a zero-based row number ordered by bucket and then by `order_by`."""
    bucket_offset = literal_array(compute_bucket_offsets(df), "bigint")[col(BUCKET_COL)]
    index_in_bucket = (
        row_number().over(Window.partitionBy(BUCKET_COL).orderBy(*order_by)) - 1
    )
    return df.withColumn(output_col, bucket_offset + index_in_bucket).drop(BUCKET_COL)


def with_position(
    df: DataFrame, key_col: str, output_col: str = "row_position"
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by the unique numeric `key_col`."""
    return with_row_number(with_range_bucket(df, key_col), [key_col], output_col)


def top_k_by_count(
    counts_df: DataFrame,
    key_col: str,
    count_col: str,
    k: int,
    max_merged: int = MAX_MERGED_ROWS,
) -> DataFrame:
    """Return the `k` rows with the highest `count_col`, breaking ties by ascending `key_col`.

    Spark merges the top `k` rows of every partition in a single task. If that would exceed `max_merged` rows,
    a histogram of the counts gives the minimum qualifying count, and rarer keys are filtered out before the merge.
    """
    if k * task_count(counts_df.sparkSession) > max_merged:
        counts_df = materialize(counts_df)
        histogram = (
            counts_df.groupBy(count_col)
            .agg(count("*").alias("n_keys"))
            .orderBy(desc(count_col))
            .take(k)
        )
        running_totals = accumulate(row.n_keys for row in histogram)
        min_count = next(
            (
                row[count_col]
                for row, total in zip(histogram, running_totals)
                if total >= k
            ),
            0,
        )
        counts_df = counts_df.filter(col(count_col) >= min_count)
    return counts_df.orderBy(desc(count_col), key_col).limit(k)
