"""Word shingling of full texts, and an exact prefilter that prunes most documents from a similarity join.

Shingles are 64-bit hashes. A comparison of two documents is wrong only if there is a collision among their shingles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pricewright.execution import estimate_num_partitions
from pricewright.llm.frames import ROW_KEY_COLS
from pricewright.llm.words import Words, to_bytes_list, from_byte_buffer, iter_slices

SHUFFLE_BLOCK_SCHEMA = "address int, records binary"
# `value` holds a shingle's lower 32 bits or a shingle count. The other fields describe its document.
RECORD_DTYPE = np.dtype(
    [("value", "<u4"), ("n_shingles", "<i4"), ("key_id", "<i8"), ("key_hash", "<i8")]
)
MIN_FRAGMENTS = 64
FRAGMENTS_PER_SPLIT = 2
# The scanned hash range covers this multiple of the number of shingles a document may have that its match lacks.
SEARCH_FACTOR = Fraction(5, 2)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text with fewer than `width` words forms a single shingle."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words.vocabulary)), np.uint64
    )[words.codes]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed=pos) | 1 for pos in range(width)], np.uint64
    )
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        shingles = (
            np.sort(np.correlate(word_hashes[start:end], multipliers[: end - start]))
            if end > start
            else word_hashes[:0]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            np.delete(shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else shingles
        )
    return shingle_sets


def shingle_text(text: Column, width: int) -> Column:
    """Return a struct of a non-null text's `shingles` and their 128-bit `digest`, which is null for an empty set."""

    @arrow_udf("digest binary, shingles array<long>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles
            for row_slice in iter_slices(texts)
            for shingles in compute_shingle_sets(texts[row_slice], width)
        ]
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            pa.binary(),
        )
        shingle_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, shingle_sets)]),
            np.concatenate(shingle_sets).view(np.int64),
        )
        return pa.record_batch(
            {"digest": digests, "shingles": shingle_lists}
        ).to_struct_array()

    return shingle_udf(text)


def find_singletons(df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return `ROW_KEY_COLS` and `n_shingles` for rows with too many unique shingles to reach `threshold`.

    The hash space is range-partitioned into fragments. Each fragment counts the shingles unique to each document,
    and the counts are summed per document. Scanning only the lower hash range is enough to identify nearly all
    singletons. Any that are missed simply go through the similarity join.
    """
    n_fragments = max(
        MIN_FRAGMENTS,
        estimate_num_partitions(df),
        FRAGMENTS_PER_SPLIT * df.rdd.getNumPartitions(),
    )
    finder = _SingletonFinder(width, threshold, n_fragments)
    postings_df = df.select(*ROW_KEY_COLS, "text").mapInArrow(
        finder.post_shingles, SHUFFLE_BLOCK_SCHEMA
    )

    def shuffle_and_reduce(
        blocks_df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        grouped_by_partition = blocks_df.repartitionById(
            n_fragments, "address"
        ).groupBy("address")
        return grouped_by_partition.applyInArrow(
            lambda blocks: reduce_fn(blocks), schema
        )

    unique_counts_df = shuffle_and_reduce(
        postings_df, finder.count_own, SHUFFLE_BLOCK_SCHEMA
    )
    return shuffle_and_reduce(
        unique_counts_df, finder.judge, "key_id long, key_hash long, n_shingles int"
    )


@dataclass(frozen=True)
class _SingletonFinder:
    """The stages of `find_singletons`. Records are packed into binary blocks, which shuffle far faster than rows."""

    width: int
    threshold: Fraction
    fragments: int

    def post_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit postings. A shingle shared within a slice is emitted once, without a document, to avoid hot keys."""
        hash_limit = max(
            int(min(SEARCH_FACTOR * (1 - self.threshold), 1) * 2**32), 2**28
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    batch["text"][row_slice], self.width
                )
                sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
                shingles = np.concatenate(shingle_sets)
                in_range = shingles >> 32 < hash_limit
                shingles = shingles[in_range]
                doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[in_range]
                counts = _count_occurrences(shingles)
                shingles = shingles[counts > 0]
                doc_indices = doc_indices[counts > 0]
                counts = counts[counts > 0]

                doc_records = np.zeros(len(shingle_sets) + 1, RECORD_DTYPE)
                doc_records["n_shingles"][:-1] = sizes
                for name in ROW_KEY_COLS:
                    doc_records[name][:-1] = batch[name][row_slice].to_numpy()
                records = doc_records.take(np.where(counts == 1, doc_indices, -1))
                records["value"] = shingles
                yield _serialize_records(
                    records, (shingles >> 32) * self.fragments // hash_limit
                )

    def count_own(self, blocks: pa.Table) -> pa.Table:
        """Count unique shingles per document. Truncated-hash collisions only undercount, so no match is lost."""
        records = _deserialize_records(blocks)
        unique_records = records.compress(
            (_count_occurrences(records["value"]) == 1) & (records["n_shingles"] > 0)
        )
        unique_records["value"] = 1
        totals = _sum_by_document(unique_records)
        return pa.table(_serialize_records(totals, totals["key_hash"] % self.fragments))

    def judge(self, blocks: pa.Table) -> pa.Table:
        totals = _sum_by_document(_deserialize_records(blocks))
        sizes = totals["n_shingles"].astype(np.int64)
        is_singleton = (
            sizes - totals["value"]
        ) * self.threshold.denominator < sizes * self.threshold.numerator
        return pa.table(
            {name: totals[name][is_singleton] for name in (*ROW_KEY_COLS, "n_shingles")}
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return an array with each value's count at one of its positions and 0 at the others."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    counts = np.zeros(len(values), np.int32)
    counts[order[is_first]] = np.diff(np.flatnonzero(is_first), append=len(values))
    return counts


def _sum_by_document(records: np.ndarray) -> np.ndarray:
    table = pa.table(
        {name: np.ascontiguousarray(records[name]) for name in RECORD_DTYPE.names}
    )
    sums = table.group_by(list(RECORD_DTYPE.names[1:]), use_threads=False).aggregate(
        [("value", "sum")]
    )
    totals = np.empty(len(sums), RECORD_DTYPE)
    for name, column in zip(sums.column_names, sums.columns):
        totals[name.removesuffix("_sum")] = column.to_numpy()
    return totals


def _serialize_records(
    records: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    # Downcast because NumPy sorts integers of up to 16 bits in linear time.
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    sizes = np.bincount(partition_ids)
    offsets = np.append(0, sizes[sizes > 0].cumsum()) * RECORD_DTYPE.itemsize
    payloads = from_byte_buffer(
        records.take(np.argsort(partition_ids, kind="stable")).view(np.uint8), offsets
    )
    return pa.record_batch(
        {
            "address": np.flatnonzero(sizes).astype(np.int32),
            "records": payloads.cast(pa.binary()),
        }
    )


def _deserialize_records(blocks: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["records"].to_pylist()), RECORD_DTYPE)
