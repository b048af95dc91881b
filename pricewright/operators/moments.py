"""Vector means and scatter matrices, the sufficient statistics for PCA and ridge regression.

One pass over the data produces a width x width partial aggregate per task. These are merged in two stages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from pricewright.batches import from_matrix, to_matrix
from pricewright.execution import coalesce_splits

MOMENTS_SCHEMA = "group int, count bigint, mean array<double>, scatter array<double>"

# Maximum number of partial aggregates collected per group, regardless of the number of input tasks.
NUM_MERGE_BUCKETS = 16


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of vectors.

    `scatter` is the sum of the outer products of the mean-centred vectors. Centring avoids catastrophic cancellation.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )


def moments_by_group(
    df: DataFrame, vector: Column, group: Column
) -> dict[int, Moments]:
    """Compute the moments of `vector` per `group`, a low-cardinality integer column such as the fold."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_merge(_compute_batch_moments(batches)))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_merge(_deserialize_moments(batches)))

    vectors_df = df.select(
        group.cast("int").alias("group"), vector.cast("array<double>").alias("vector")
    )
    partials_df = coalesce_splits(vectors_df).mapInArrow(
        aggregate_partition, MOMENTS_SCHEMA
    )
    # Derive the merge bucket from the partition ID so that a retried task sends its output to the same partitions.
    bucketed_df = partials_df.withColumn(
        "slot", spark_partition_id() % NUM_MERGE_BUCKETS
    ).repartition("group", "slot")
    merged_df = bucketed_df.drop("slot").mapInArrow(merge_partials, MOMENTS_SCHEMA)
    return _merge(_deserialize_moments(merged_df.toArrow().to_batches()))


def _compute_batch_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        matrix = to_matrix(batch["vector"])
        for group in np.unique(groups).tolist():
            yield group, Moments.of(matrix[groups == group])


def _merge(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    totals = {}
    for group, moments in partials:
        totals[group] = totals[group] + moments if group in totals else moments
    return totals


def _serialize_moments(totals: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
    for group, moments in totals.items():
        yield pa.record_batch(
            {
                "group": pa.array([group], pa.int32()),
                "count": [moments.count],
                "mean": from_matrix(moments.mean.reshape(1, -1)),
                "scatter": from_matrix(moments.scatter.reshape(1, -1)),
            }
        )


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group, count, mean, scatter in zip(*batch.columns):
            scatter_matrix = scatter.values.to_numpy().reshape(len(mean), len(mean))
            yield group.as_py(), Moments(
                count.as_py(), mean.values.to_numpy(), scatter_matrix
            )
