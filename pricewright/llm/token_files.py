"""Store a tokenized corpus as Arrow stream files that give a trainer zero-copy random access to sequences.

A folder contains the shards and `manifest.json`, which is written last and lists them in order. Each shard is a
stream of record batches, all the same length except the last, with one row per sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of bool; false only in the padding of a shard's last sequence
    doc_ids         ids of the documents that end in this sequence
    doc_ends        end offset of each of those documents, relative to the start of the sequence
"""

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from pricewright.execution import estimate_num_partitions
from pricewright.llm.frames import doc_id, text_or_empty
from pricewright.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    get_worker_encoder,
)
from pricewright.llm.words import from_byte_buffer, iter_slices
from pricewright.sources import storage

MANIFEST_FILE = "manifest.json"
SHARD_SCHEMA = "file string, sequences long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Shape and token id type of the record batches in a folder's shards."""

    sequence_length: int
    batch_sequences: int
    id_type: str

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.type_for_alias(self.id_type), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def batches(
        self, encoded_chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack chunks of (document ids, tokens, token offsets) into record batches."""
        batch_tokens = self.sequence_length * self.batch_sequences
        doc_ids = pa.array([], pa.int64())
        tokens = np.empty(0, TOKEN_ID_DTYPE)
        doc_ends = np.empty(0, np.int64)
        for chunk_doc_ids, chunk_tokens, offsets in encoded_chunks:
            doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
            tokens, doc_ends = np.append(tokens, chunk_tokens), np.append(
                doc_ends, offsets[1:] + len(tokens)
            )
            while len(tokens) >= batch_tokens:
                n_docs = np.searchsorted(doc_ends, batch_tokens, side="right")
                yield self._batch(
                    doc_ids[:n_docs], tokens[:batch_tokens], doc_ends[:n_docs]
                )
                doc_ids = doc_ids[n_docs:]
                tokens = tokens[batch_tokens:]
                doc_ends = doc_ends[n_docs:] - batch_tokens
        if len(tokens):
            yield self._batch(doc_ids, tokens, doc_ends)

    def _batch(
        self, doc_ids: pa.Array, tokens: np.ndarray, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        length = self.sequence_length
        padding = (0, -len(tokens) % length)
        list_offsets = np.searchsorted(
            doc_ends, np.arange(0, len(tokens) + length, length), side="right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(tokens.astype(self.id_type), padding), length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(tokens), bool), padding), length
            ),
            pa.ListArray.from_arrays(list_offsets, doc_ids),
            pa.ListArray.from_arrays(
                list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        ]
        return pa.record_batch(columns, self.schema)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the tokens to a new folder, sorted by `doc_id`.

    A null or empty text produces only `end_id`. Rows with the same `doc_id` are ordered by text hash, and null ids
    sort last. Other columns are ignored, and an empty input produces a manifest with no shards.
    Each task attempt writes its own file, and the manifest lists only files from successful attempts.
    """
    spark = documents.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    layout = ShardLayout(
        sequence_length, batch_sequences, "uint16" if max_token_id < 2**16 else "uint32"
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    folder_uri = storage.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = (
            (
                batch["doc_id"][chunk],
                *get_worker_encoder(tokenizer).encode(batch["text"][chunk], end_id),
            )
            for batch in batches
            for chunk in iter_slices(batch["text"])
        )
        task = TaskContext.get()
        file_name = f"shard-{task.partitionId():07d}-{task.taskAttemptId()}.arrows"
        return _write_shard(layout.batches(encoded_chunks), folder_uri, file_name)

    df = documents.select(doc_id(), text_or_empty())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = df.repartitionByRange(
        estimate_num_partitions(df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = [
        shard.asDict()
        for shard in sorted(
            sorted_df.mapInArrow(write_partition, SHARD_SCHEMA).collect()
        )
    ]
    manifest = asdict(layout) | {"end_id": end_id, "shards": shards}
    storage.write_bytes(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=1).encode()
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files, using one task per shard.

    `start` is the document's token offset in the corpus, `n_tokens` includes the end id, and `ids` holds the
    token ids as little-endian unsigned 32-bit integers.
    """
    shards = json.loads(storage.read_bytes(spark, f"{folder}/{MANIFEST_FILE}"))[
        "shards"
    ]
    shard_offsets = list(accumulate((shard["tokens"] for shard in shards), initial=0))
    folder_uri = storage.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                with _open_file(
                    f"{folder_uri}/{shards[shard_index]['file']}"
                ) as source:
                    yield from _reassemble_documents(
                        pa.ipc.open_stream(source), shard_offsets[shard_index]
                    )

    return spark.range(len(shards), numPartitions=max(len(shards), 1)).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


class TokenSequenceDataset:
    """Map-style training dataset over the sequences in a folder. Does not require a Spark session.

    Local shards are memory-mapped, and the returned arrays are zero-copy views of the mapping.
    """

    def __init__(self, folder: str, max_open_shards: int = 64):
        with _open_file(f"{folder}/{MANIFEST_FILE}") as source:
            manifest = json.loads(source.read())
        self._files = [f"{folder}/{shard['file']}" for shard in manifest["shards"]]
        self._starts = list(
            accumulate((shard["sequences"] for shard in manifest["shards"]), initial=0)
        )
        self._batch_sequences = manifest["batch_sequences"]
        self._batches = lru_cache(max_open_shards)(
            lambda file: list(pa.ipc.open_stream(_open_file(file)))
        )

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the input ids and attention mask of the sequence at `index`."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = bisect_right(self._starts, index) - 1
        batch_index, row_index = divmod(
            index - self._starts[shard_index], self._batch_sequences
        )
        batch = self._batches(self._files[shard_index])[batch_index]
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str, file_name: str
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its manifest entry. Do nothing if there are no batches."""
    if (batch := next(batches, None)) is None:
        return
    fs, folder = storage.get_arrow_filesystem(folder_uri)
    fs.create_dir(folder)
    n_sequences = n_tokens = 0
    with fs.open_output_stream(f"{folder}/{file_name}") as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            n_sequences, n_tokens = (
                n_sequences + len(batch),
                n_tokens + batch["attention_mask"].flatten().true_count,
            )
            batch = next(batches, None)
    yield pa.record_batch(
        {"file": [file_name], "sequences": [n_sequences], "tokens": [n_tokens]}
    )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a shard's packed sequences. `start` is the token offset of the first document."""
    carryover = np.empty(0, TOKEN_ID_DTYPE)
    for batch in batches:
        tokens = np.concatenate(
            [carryover, batch["input_ids"].flatten().to_numpy()], dtype=TOKEN_ID_DTYPE
        )
        sequence_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.append(
            0, len(carryover) + sequence_starts + batch["doc_ends"].flatten().to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_byte_buffer(tokens, offsets * TOKEN_ID_DTYPE.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        start = start + offsets[-1]
        carryover = tokens[offsets[-1] :]


def _open_file(uri: str) -> pa.NativeFile:
    fs, path = storage.get_arrow_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
