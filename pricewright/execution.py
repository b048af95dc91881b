"""Spark execution helpers: shared scratch storage, checkpointing, partitioning and concurrent actions."""

import math
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from pricewright.sources import storage

MIN_SPLITS_PER_CORE = 3
SPLITS_PER_LONG_TASK = 64
MAX_BROADCAST_BYTES = 64 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="pricewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/pricewright/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `make_scratch_path` and delete it recursively on exit."""
    scratch_dir = make_scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Materialize a join input and hint broadcast if its JSON size is within `MAX_BROADCAST_BYTES`, else sort-merge."""
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return rows.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def task_count(spark: SparkSession) -> int:
    """Return the task count for full-table work: the larger of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(scan_df: DataFrame) -> int:
    """Return a partition count that scales with `scan_df`, so that partition size stays bounded as the data grows."""
    return max(task_count(scan_df.sparkSession), scan_df.rdd.getNumPartitions())


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether skewed splits could leave most cores idle. With many splits per core, the load balances itself."""
    return (
        scan_df.rdd.getNumPartitions()
        < MIN_SPLITS_PER_CORE * scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across cores before expensive per-row work. Large scans are not shuffled."""
    return (
        scan_df.repartition(scan_df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(scan_df)
        else scan_df
    )


def coalesce_splits(rows: DataFrame) -> DataFrame:
    """Coalesce input splits without a shuffle, for passes in which each task emits a large partial aggregate.

    The number of splits per task is bounded, so task size and retry cost do not grow with the table.
    """
    return rows.coalesce(
        max(
            task_count(rows.sparkSession),
            _estimate_num_splits(rows) // SPLITS_PER_LONG_TASK,
        )
    )


def installments(rows: DataFrame, key: str, size: int) -> Iterator[DataFrame]:
    """Yield batches of about `size` rows, so that the caller can commit slow work after each batch.

    Rows with the same `key` go to the same batch. If there are several batches, the data is first written to the
    shared directory partitioned by batch, so that each batch reads only its own rows.
    """
    spark = rows.sparkSession
    num_batches = math.ceil(rows.count() / size)
    if num_batches <= 1:
        yield rows
        return
    staging_dir = make_scratch_path(spark, "installments")
    batched_df = rows.withColumn("installment", pmod(xxhash64(key), lit(num_batches)))
    batched_df.hint("rebalance", "installment").write.partitionBy(
        "installment"
    ).parquet(staging_dir)
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_dir)
    for batch_id in range(num_batches):
        yield staged_df.filter(col("installment") == batch_id).drop("installment")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions on `max_workers` threads (default: one each) and return the results in order."""
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        return list(
            pool.map(
                operator.call,
                [inheritable_thread_target(spark)(action) for action in actions],
            )
        )


def _estimate_num_splits(rows: DataFrame) -> int:
    """Estimate the split count of the files and checkpoints that `rows` reads. Unlike `rdd`, this runs no shuffle."""
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    num_splits = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRDD":
            num_splits += leaf.rdd().getNumPartitions()
        elif leaf.nodeName() == "LogicalRelation":
            num_splits += leaf.relation().sizeInBytes() // split_bytes
    return min(num_splits, 2**31)
