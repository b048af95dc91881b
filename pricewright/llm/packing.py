"""Pack documents into training sequences with little padding, splitting only those that exceed the sequence length.

The packing plan is computed from the histogram of chunk lengths, which is small for any corpus. Each chunk is then
assigned to a sequence by its rank within its size class.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricewright.execution import repartition_if_small
from pricewright.functions.vectors import literal_array
from pricewright.llm.cutting_stock import merge_size_classes, solve_cutting_stock
from pricewright.llm.frames import (
    ROW_COL,
    doc_id,
    create_broadcast_table,
    checkpoint_and_cleanup,
    unwrap_row,
    text_or_empty,
    with_global_index,
    wrap_row,
)
from pricewright.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    get_worker_encoder,
)
from pricewright.llm.words import from_byte_buffer, iter_slices

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = "size_class int, first_rank long, end_rank long, per_sequence int, first_sequence long"


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the ids into chunks of `capacity` plus any remainder.

    A chunk covers `length` of its document's `doc_tokens` tokens, beginning at `start`. `ids` stores them as
    little-endian uint32 values. Null or empty text yields one chunk containing only `end_id`. Duplicate rows yield
    duplicate chunks, a null `doc_id` is preserved, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, offsets = get_worker_encoder(tokenizer).encode(
                    batch["text"][row_slice], end_id
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], token_ids, offsets, capacity
                )

    return repartition_if_small(documents.select(doc_id(), text_or_empty())).mapInArrow(
        chunk_batches, CHUNK_SCHEMA
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int = 2048, size_classes: int = 256
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` within that sequence. Both are zero-based and contiguous.

    Chunks must have a `doc_id`, a `start` and a `length` between 1 and `capacity`. Ties in length are broken by
    `doc_id`, `start` and a hash of all columns, so the result is deterministic even with null or duplicate ids.
    For planning, lengths are rounded up to at most `size_classes` distinct sizes. Empty input yields no sequences.
    """
    chunks_df = checkpoint_and_cleanup(
        chunks_df.select(
            wrap_row(),
            "doc_id",
            "start",
            "length",
            monotonically_increasing_id().alias("no"),
        )
    )
    histogram = chunks_df.groupBy("length").count().orderBy("length").take(capacity + 1)
    if not all(
        length is not None and 1 <= length <= capacity for length, _ in histogram
    ):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    sizes, demand = merge_size_classes(
        *np.array(histogram, np.int64).reshape(-1, 2).T, size_classes
    )
    placements_df = create_broadcast_table(
        chunks_df.sparkSession,
        _build_placements(*solve_cutting_stock(sizes, demand, capacity)),
        PLACEMENT_SCHEMA,
    )

    ranked_df = _rank_within_size_class(chunks_df, sizes, demand)
    assigned_df = ranked_df.join(placements_df, "size_class").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned_df = assigned_df.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size_class"), "rank"
    )
    return unwrap_row(
        assigned_df.withColumn(
            "offset", F.sum("length").over(sequence_window) - col("length")
        ),
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `capacity` unless the sequence length is a power of two, which can be batched without padding.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("members")
    )
    token_ids = aggregate(
        "members.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        rpad(
            token_ids,
            (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * capacity
    chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": from_byte_buffer(
                token_ids, chunk_offsets * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def _build_placements(patterns: np.ndarray, pattern_counts: np.ndarray) -> list[dict]:
    """Map each (pattern, size class) pair to a range of chunk ranks and the sequences they are assigned to."""
    chunk_counts = patterns * pattern_counts[:, None]
    end_rank = chunk_counts.cumsum(axis=0)
    first_sequence = pattern_counts.cumsum() - pattern_counts
    return [
        {
            "size_class": size_class,
            "first_rank": int(
                end_rank[pattern, size_class] - chunk_counts[pattern, size_class]
            ),
            "end_rank": int(end_rank[pattern, size_class]),
            "per_sequence": int(patterns[pattern, size_class]),
            "first_sequence": int(first_sequence[pattern]),
        }
        for pattern, size_class in np.argwhere(patterns).tolist()
    ]


def _rank_within_size_class(
    chunks_df: DataFrame, sizes: np.ndarray, demand: np.ndarray
) -> DataFrame:
    """Add `size_class` and a zero-based `rank` within it. The checkpointed row id `no` lets duplicates span tasks."""
    indexed_df = with_global_index(
        chunks_df,
        "length",
        "doc_id",
        "start",
        xxhash64(col(ROW_COL).cast("string")),
        "no",
    )
    length_to_class = literal_array(
        np.searchsorted(sizes, np.arange(sizes.max(initial=0) + 1)), "int"
    )
    bucketed_df = indexed_df.withColumn(
        "size_class", length_to_class[col("length").cast("int")]
    )
    class_offset = literal_array(np.append(0, demand.cumsum()), "bigint")[
        col("size_class")
    ]
    return bucketed_df.withColumn("rank", col("place") - class_offset)
