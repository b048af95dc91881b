"""Exact top-k inner product search using distributed histogram selection.

The full score matrix is never stored or sorted. Each pass scores all candidates against a block of queries and
returns only histograms, which narrow the range of each query's kth score. A final pass emits the candidates at or
above that score. Candidate vectors are never shuffled, and only the query block is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    transform,
)

from pricewright.execution import installments, make_scratch_path
from pricewright.functions.numbers import is_finite
from pricewright.llm.frames import checkpoint_and_cleanup

NUM_BINS = 64
SCORES_PER_TILE = 1 << 19
# Differences between scores must fit into 64 bits.
MAX_SCORE = 2**62 - 1024
CANDIDATE_SCHEMA = "query int, query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(`scale` * x) for each x in `embedding`.

    Rows are dropped if the id or the embedding is null, or if any component is null or non-finite.
    """
    values = col("embedding").cast("array<double>")
    valid_df = embeddings.filter(col("vec_id").isNotNull() & forall(values, is_finite))
    vector = transform(values, lambda value: floor(value * scale))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 8192
) -> DataFrame:
    """Return up to `k` candidates per query with the highest inner products: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs use the output schema of `quantize`; other columns are ignored. Ties go to the smaller `vec_id`.
    Candidates with the query's own id are excluded. Duplicate queries each get results, and duplicate candidates
    can occupy several ranks. Shorter vectors are zero-padded, and scores saturate at `MAX_SCORE`.
    Queries are processed in blocks of about `block_size`. The result is empty if either input is empty.
    """
    candidates = checkpoint_and_cleanup(candidates.select("vec_id", "vector"))
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    max_norm = candidates.agg(sqrt(F.max(squared_norm))).first()[0] or 0.0
    indexed_df = checkpoint_and_cleanup(
        queries.select(
            "vec_id", "vector", monotonically_increasing_id().alias("number")
        )
    )
    spark = queries.sparkSession
    results_path = make_scratch_path(queries.sparkSession, "top-k")
    for block_df in installments(indexed_df, "number", block_size):
        query_table = block_df.toArrow()
        vectors = _to_padded_matrix(query_table["vector"].combine_chunks())
        queries_bc = spark.sparkContext.broadcast(
            (query_table["vec_id"].to_numpy(), vectors)
        )
        bounds = np.minimum(
            np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9) + 1, MAX_SCORE
        )
        kth_scores = find_kth_scores(queries_bc, candidates, k, bounds.astype(np.int64))
        _rank_top_k(queries_bc, candidates, k, kth_scores).write.mode("append").parquet(
            results_path
        )
        queries_bc.destroy()
    return spark.read.parquet(results_path)


def find_kth_scores(
    queries_bc: Broadcast, candidates: DataFrame, k: int, bounds: np.ndarray
) -> np.ndarray:
    """Return each query's kth highest score, or its lowest if it has fewer than `k` scores.

    All of a query's scores must lie within [-`bounds`, `bounds`].
    """
    low = -bounds
    high = bounds
    target_rank = np.full(len(bounds), k)
    query_idx = np.arange(len(bounds))
    while (low < high).any():
        bin_width = (high - low) // NUM_BINS + 1
        counts = _score_histograms(queries_bc, candidates, low, high, bin_width)
        cumulative_counts = counts.cumsum(axis=1)
        target_rank = np.minimum(target_rank, cumulative_counts[:, -1])
        target_bin = (cumulative_counts >= target_rank[:, None]).argmax(axis=1)
        target_rank -= (cumulative_counts - counts)[query_idx, target_bin]
        high = high - target_bin * bin_width
        low = np.maximum(low, high - bin_width + 1)
    return low


def _score_histograms(
    queries_bc: Broadcast,
    candidates: DataFrame,
    low: np.ndarray,
    high: np.ndarray,
    bin_width: np.ndarray,
) -> np.ndarray:
    """Return a (query, bin) matrix of score counts, with bins of `bin_width` descending from `high` to `low`."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(low) * NUM_BINS, np.int64)
        for _, scores in _iter_score_tiles(queries_bc, batches):
            in_range = (scores >= low[:, None]) & (scores <= high[:, None])
            query_idx = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
            bins = (high[query_idx] - scores[in_range]) // bin_width[query_idx]
            counts += np.bincount(query_idx * NUM_BINS + bins, minlength=len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        candidates.mapInArrow(count_bins, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(low), NUM_BINS), np.int64)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _rank_top_k(
    queries_bc: Broadcast, candidates: DataFrame, k: int, kth_scores: np.ndarray
) -> DataFrame:
    """Rank the candidates at or above each query's kth score and keep the top `k`.

    Fewer than `k` scores exceed the kth, but any number can tie with it. Only the `k` smallest tied ids in each
    tile can make the result, so the other ties are pruned before the shuffle.
    """

    def prune_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidate_ids, scores in _iter_score_tiles(queries_bc, batches):
            query_idx, candidate_idx = np.nonzero(scores >= kth_scores[:, None])
            is_tied = scores[query_idx, candidate_idx] == kth_scores[query_idx]
            ties_before = is_tied.cumsum() - is_tied
            keep_mask = ~is_tied | (
                ties_before - ties_before[np.searchsorted(query_idx, query_idx)] < k
            )
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            yield pa.record_batch(
                {
                    "query": query_idx.astype(np.int32),
                    "query_id": queries_bc.value[0][query_idx],
                    "vec_id": candidate_ids[candidate_idx],
                    "score": scores[query_idx, candidate_idx],
                }
            )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked_df = (
        candidates.mapInArrow(prune_candidates, CANDIDATE_SCHEMA)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _iter_score_tiles(
    queries_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's sorted candidate ids and its (query, candidate) score matrix.

    Self-matches are masked with a value below every valid score.
    """
    query_ids, query_vectors = queries_bc.value
    tile_size = max(SCORES_PER_TILE // max(len(query_ids), 1), 1)
    for batch in batches:
        for start in range(0, len(batch), tile_size):
            tile = batch.slice(start, tile_size).sort_by("vec_id")
            candidate_ids = tile["vec_id"].to_numpy()
            scores = _inner_products(query_vectors, _to_padded_matrix(tile["vector"]))
            scores[query_ids[:, None] == candidate_ids] = -MAX_SCORE - 1
            yield candidate_ids, scores


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats where no sum can exceed 2^53 and Python integers otherwise."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    scores = (
        (left.astype(float) @ right.astype(float).T)
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    if left_norms.max(initial=0) * right_norms.max(initial=0) >= 2**52:
        for i, j in np.argwhere(np.outer(left_norms, right_norms) >= 2**52):
            scores[i, j] = min(
                max(left[i].astype(object) @ right[j].astype(object), -MAX_SCORE),
                MAX_SCORE,
            )
    return scores


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
