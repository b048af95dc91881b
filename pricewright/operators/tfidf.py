"""Unigram and bigram vocabularies and TF-IDF weighting.

Spark tokenizes the text. Bigrams are then built and counted on dictionary-encoded token IDs, one batch of
documents at a time, so each distinct bigram string is built once per batch and only counts are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, broadcast, col, inline

from pricewright.batches import SparseRows
from pricewright.execution import run_concurrently
from pricewright.functions.text import remove_stop_words, tokenize
from pricewright.operators.listing_features import TEXT_COL
from pricewright.operators.ranking import top_k_by_count
from pricewright.sources.tables import load_state, save_state

MAX_STOP_WORDS = 10_000
TERM_COUNTS_SCHEMA = "term string, total_count bigint, doc_count bigint"
SPARSE_VECTOR_SCHEMA = "term_indices array<int>, term_counts array<bigint>, weights array<double>, n_unknown bigint"


@dataclass(frozen=True)
class Vocabulary:
    """A fitted TF-IDF vocabulary.

    `table` holds `(term, total_count, doc_count, idf)` in code-point order; a term's index is its row position.
    """

    table: pa.Table
    stop_words: tuple[str, ...] = ()

    def __len__(self) -> int:
        return len(self.table)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with a `term_index` column."""
        return spark.createDataFrame(
            self.table.add_column(
                1, "term_index", pa.array(range(len(self)), pa.int32())
            )
        )

    def weigh(self, df: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
        """Add each row's sparse TF-IDF vector, without a shuffle.

        `term_indices` is sorted ascending; `term_counts` and the L2-normalized `weights` are aligned with it.
        `n_unknown` counts the occurrences of out-of-vocabulary terms.
        """
        broadcast_vocab = df.sparkSession.sparkContext.broadcast(
            self.table.select(["term", "idf"])
        )

        @arrow_udf(SPARSE_VECTOR_SCHEMA)
        def vectorize(words: pa.Array) -> pa.Array:
            return _build_sparse_vectors(words, broadcast_vocab.value)

        return df.withColumn(
            "_vector", vectorize(_extract_words(text_col, self.stop_words))
        ).select(*df.columns, "_vector.*")

    def pack(
        self, df: DataFrame, output_col: str, text_col: str = TEXT_COL
    ) -> DataFrame:
        """Add `output_col`: the sorted term indices of all in-vocabulary occurrences, packed into one binary value.

        This takes two bytes per occurrence for up to 65,535 terms and fully determines the row's TF-IDF vector.
        """
        broadcast_terms = df.sparkSession.sparkContext.broadcast(self.table["term"])

        @arrow_udf("binary")
        def pack_terms(words: pa.Array) -> pa.Array:
            return _pack_terms(words, broadcast_terms.value)

        return df.withColumn(
            output_col, pack_terms(_extract_words(text_col, self.stop_words))
        )

    def unpacker(self) -> Callable[[pa.Array], SparseRows]:
        """Return a function that tasks can use to decode `pack` output into the same vectors as `weigh`."""
        return partial(_unpack_terms, idf=self.table["idf"].to_numpy())

    def term_weights(
        self, df: DataFrame, key_col: str = "line_no", text_col: str = TEXT_COL
    ) -> DataFrame:
        """Return the TF-IDF matrix in long format: `(key_col, term, term_count, weight)`."""
        entries = inline(arrays_zip("term_indices", "term_counts", "weights"))
        long_df = self.weigh(df, text_col).select(
            key_col, entries.alias("term_index", "term_count", "weight")
        )
        # Broadcast the vocabulary: its size is capped by configuration, and a shuffle join would skew on common terms.
        terms_df = broadcast(
            self.to_frame(df.sparkSession).select("term_index", "term")
        )
        return long_df.join(terms_df, "term_index").select(
            key_col, "term", "term_count", "weight"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        run_concurrently(
            spark,
            lambda: save_state(
                spark,
                f"{folder}/terms",
                **dict(zip(self.table.column_names, self.table.columns)),
            ),
            lambda: save_state(
                spark,
                f"{folder}/stop_words",
                word=pa.array(self.stop_words, pa.string()),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        stop_words = load_state(spark, f"{folder}/stop_words")["word"].to_pylist()
        return cls(
            load_state(spark, f"{folder}/terms").drop_columns("pos"), tuple(stop_words)
        )


def collect_stop_words(stop_words_df: DataFrame) -> tuple[str, ...]:
    """Collect the `word` column of a stop word table into a sorted tuple."""
    words = [row.word for row in stop_words_df.select("word").take(MAX_STOP_WORDS + 1)]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"A stop word list may hold at most {MAX_STOP_WORDS} words")
    return tuple(sorted(words))


def fit_vocabulary(
    df: DataFrame,
    max_terms: int,
    stop_words: Sequence[str] = (),
    text_col: str = TEXT_COL,
) -> Vocabulary:
    """Fit a vocabulary of the `max_terms` most frequent terms, breaking ties by term. Each row is one document."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, doc_ids, term_ids = _extract_terms(batch["words"])
            _, doc_term_ids, _ = _count_cells(doc_ids, term_ids, len(terms))
            counts = {
                "total_count": np.bincount(term_ids),
                "doc_count": np.bincount(doc_term_ids),
            }
            yield pa.record_batch({"term": terms} | counts)

    batch_counts_df = df.select(_extract_words(text_col, stop_words)).mapInArrow(
        count_terms, TERM_COUNTS_SCHEMA
    )
    counts_df = batch_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("total_count", "doc_count"))
    )
    top_terms_df = top_k_by_count(counts_df, "term", "total_count", max_terms)
    table, n_documents = run_concurrently(
        df.sparkSession, top_terms_df.toArrow, df.count
    )
    idf = np.log((1 + n_documents) / (1 + table["doc_count"].to_numpy())) + 1
    return Vocabulary(
        table.append_column("idf", pa.array(idf)).sort_by("term"), tuple(stop_words)
    )


def find_frequent_terms(
    df: DataFrame, max_terms: int, epsilon: float = 5e-6, text_col: str = TEXT_COL
) -> DataFrame:
    """Return `(term, est_count)` for the most frequent terms, without shuffling the long tail of rare bigrams.

    Each batch prunes terms that make up at most a fraction `epsilon` of its occurrences, but always keeps its
    top `max_terms`. An estimate therefore undercounts by at most that fraction of all occurrences.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, _, term_ids = _extract_terms(batch["words"])
            counts = np.bincount(term_ids)
            n_frequent = np.count_nonzero(counts > epsilon * len(term_ids))
            top_term_ids = np.argsort(-counts)[: max(n_frequent, max_terms)]
            yield pa.record_batch({"term": terms, "count": counts}).take(top_term_ids)

    batch_counts_df = df.select(_extract_words(text_col)).mapInArrow(
        count_frequent_terms, "term string, count bigint"
    )
    estimates_df = batch_counts_df.groupBy("term").agg(
        F.sum("count").alias("est_count")
    )
    return top_k_by_count(estimates_df, "term", "est_count", max_terms)


def _extract_words(text_col: str, stop_words: Sequence[str] = ()) -> Column:
    return remove_stop_words(tokenize(col(text_col)), stop_words).alias("words")


def _extract_terms(words: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct unigrams and bigrams, plus the document index and term index of each occurrence."""
    encoded_words = words.flatten().dictionary_encode()
    doc_ids = pc.list_parent_indices(words).to_numpy()
    unigrams = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    is_same_doc = doc_ids[1:] == doc_ids[:-1]
    bigrams = pa.array(
        (word_ids[:-1] * len(unigrams) + word_ids[1:])[is_same_doc]
    ).dictionary_encode()
    bigram_words = map(
        unigrams.take, np.divmod(bigrams.dictionary.to_numpy(), len(unigrams))
    )
    return (
        pa.concat_arrays(
            [
                unigrams,
                pc.binary_join_element_wise(
                    *bigram_words, pa.scalar(" ", unigrams.type)
                ),
            ]
        ),
        np.concatenate([doc_ids, doc_ids[1:][is_same_doc]]),
        np.concatenate([word_ids, len(unigrams) + bigrams.indices.to_numpy()]),
    )


def _count_cells(
    row_ids: np.ndarray, col_ids: np.ndarray, n_cols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and count of each distinct matrix cell, in row-major order."""
    flat_indices, counts = np.unique(row_ids * n_cols + col_ids, return_counts=True)
    return *np.divmod(flat_indices, n_cols), counts


def _build_sparse_vectors(words: pa.ListArray, vocabulary: pa.Table) -> pa.StructArray:
    """Build one `SPARSE_VECTOR_SCHEMA` struct per list of words."""
    terms, doc_ids, term_ids = _extract_terms(words)
    vocab_ids = (
        pc.index_in(terms, vocabulary["term"]).fill_null(-1).to_numpy()[term_ids]
    )
    in_vocab = vocab_ids >= 0
    row_ids, indices, counts = _count_cells(
        doc_ids[in_vocab], vocab_ids[in_vocab], len(vocabulary)
    )
    weights = _l2_normalize_rows(
        row_ids, counts * vocabulary["idf"].to_numpy()[indices]
    )
    offsets = np.searchsorted(row_ids, np.arange(len(words) + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices.astype(np.int32), counts, weights)
    ]
    n_unknown = np.bincount(doc_ids[~in_vocab], minlength=len(words))
    return pa.StructArray.from_arrays(
        [*list_arrays, n_unknown],
        ["term_indices", "term_counts", "weights", "n_unknown"],
    )


def _l2_normalize_rows(row_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]


def _pack_terms(words: pa.ListArray, vocabulary: pa.ChunkedArray) -> pa.BinaryArray:
    terms, doc_ids, term_ids = _extract_terms(words)
    vocab_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    row_ids, indices = np.divmod(
        np.sort((doc_ids * len(vocabulary) + vocab_ids)[vocab_ids >= 0]),
        len(vocabulary),
    )
    indices = indices.astype(_index_dtype(len(vocabulary)))
    offsets = (
        np.searchsorted(row_ids, np.arange(len(words) + 1)) * indices.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(indices)]
    )


def _unpack_terms(packed: pa.Array, idf: np.ndarray) -> SparseRows:
    packed = packed.cast(pa.large_binary())
    index_dtype = _index_dtype(len(idf))
    _, doc_offsets, data_buffer = packed.buffers()
    doc_offsets = (
        np.frombuffer(doc_offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        // index_dtype.itemsize
    )
    vocab_ids = np.frombuffer(data_buffer or b"", index_dtype, doc_offsets[-1])[
        doc_offsets[0] :
    ].astype(np.int32)
    doc_ids = np.repeat(np.arange(len(packed)), np.diff(doc_offsets))
    run_starts = np.flatnonzero(np.diff(doc_ids * len(idf) + vocab_ids, prepend=-1))
    row_ids = doc_ids[run_starts]
    indices = vocab_ids[run_starts]
    counts = np.diff(run_starts, append=len(vocab_ids))
    offsets = np.searchsorted(row_ids, np.arange(len(packed) + 1))
    return SparseRows(
        offsets, indices, _l2_normalize_rows(row_ids, counts * idf[indices])
    )


def _index_dtype(n_terms: int) -> np.dtype:
    return np.min_scalar_type(n_terms).newbyteorder("<")
