"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql.functions import col, spark_partition_id, when

from pricewright.llm.frames import with_global_index
from tests.llm.corpus import collect_multiset


def test_global_index_follows_sort_order_and_splits_hot_key(spark, many_tasks):
    df = spark.range(4000).withColumn(
        "key", when(col("id") % 10 == 0, -col("id")).otherwise(1)
    )
    indexed_df = with_global_index(df, "key", "id")
    assert [row.place for row in indexed_df.orderBy("key", "id").collect()] == list(
        range(4000)
    )
    assert (
        max(collect_multiset(indexed_df.select(spark_partition_id())).values()) < 1000
    )
