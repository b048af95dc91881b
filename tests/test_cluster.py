"""Tests for cluster behavior: skew handling, distributed execution plans and shared storage."""

import re
import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from pricewright import execution
from pricewright.execution import (
    run_concurrently,
    installments,
    materialize,
    make_scratch_path,
    get_shared_dir,
    repartition_if_small,
)
from pricewright.operators.folds import assign_stratified_folds
from pricewright.operators.lookup import find_hot_keys, lookup
from pricewright.operators.moments import moments_by_group
from pricewright.operators.ranking import top_k_by_count, with_position
from pricewright.queries import folds, text
from tests.helpers import assert_same_rows, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def no_shortcuts(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Skewed listings: one third share the same key and price, and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id AS line_no", key_expr, "IF(id % 3 = 0, 9.99D, id / 7) AS price"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_splits_hot_keys_and_matches_regular_join(
    spark, no_shortcuts, skewed, how
):
    lookup_df = (
        skewed.filter("line_no % 2 = 0")
        .groupBy("key")
        .agg(F.min("line_no").alias("first"))
    )
    assert set(find_hot_keys(skewed, "key")) == {"hot", None}
    joined_df = lookup(skewed, lookup_df, "key", spread_by="line_no", how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_task_share(materialize(joined_df)) < 0.25


def test_hot_key_count_scales_with_task_count(spark, monkeypatch):
    monkeypatch.setattr("pricewright.operators.lookup.task_count", lambda spark: 4000)
    assert (
        len(find_hot_keys(spark.range(800 * 200).selectExpr("id % 800 AS key"), "key"))
        == 800
    )


def test_coalesce_splits_caps_splits_per_task(spark, monkeypatch):
    monkeypatch.setattr(execution, "SPLITS_PER_LONG_TASK", 2)
    num_tasks = execution.task_count(spark)
    df = materialize(spark.range(100, numPartitions=4 * num_tasks))
    assert execution.coalesce_splits(df).rdd.getNumPartitions() == 2 * num_tasks


def test_row_numbering_and_fold_assignment_avoid_partition_skew(no_shortcuts, skewed):
    for result_df in (
        with_position(skewed, "line_no"),
        assign_stratified_folds(skewed),
    ):
        assert largest_task_share(materialize(result_df)) < 0.25


@pytest.mark.parametrize("size", [1, 10, 25, 500])
def test_top_k_is_unchanged_by_pruning_rare_keys(spark, size):
    counts_df = spark.range(100).selectExpr(
        "string(id) AS term", "id % 10 + 1 AS count"
    )
    expected = sorted(
        collect_sorted_rows(counts_df), key=lambda row: (-row[1], row[0])
    )[:size]
    assert [
        tuple(row)
        for row in top_k_by_count(
            counts_df, "term", "count", size, max_merged=0
        ).collect()
    ] == expected


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    few_partitions_df, many_partitions_df = (
        spark.range(10, numPartitions=count)
        for count in (1, 4 * spark.sparkContext.defaultParallelism)
    )
    assert repartition_if_small(many_partitions_df) is many_partitions_df
    assert (
        repartition_if_small(few_partitions_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_moments_are_independent_of_partitioning(spark):
    matrix = np.random.default_rng(14).normal(size=(90, 3))
    df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id int, vector array<double>"
    )
    for num_partitions in (1, 7):
        odd_id_moments = moments_by_group(
            df.repartition(num_partitions), col("vector"), col("id") % 2
        )[1]
        np.testing.assert_allclose(
            odd_id_moments.scatter / (odd_id_moments.count - 1), np.cov(matrix[1::2].T)
        )


def test_materialize_uses_reliable_checkpoint_in_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    df = materialize(spark.range(5))
    assert collect_sorted_rows(df) == [(i,) for i in range(5)]
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert make_scratch_path(spark, "job").startswith(shared_dir)


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(conf: dict[str, str]):
        sc = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))


def test_chunks_contain_each_row_once_and_colocate_keys(spark):
    df = spark.range(60).withColumn("key", col("id") % 20)
    chunks = [collect_sorted_rows(chunk_df) for chunk_df in installments(df, "key", 25)]
    assert len(chunks) == 3
    assert sorted(row for chunk in chunks for row in chunk) == collect_sorted_rows(df)
    assert sum(len({key for _, key in chunk}) for chunk in chunks) == 20


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
