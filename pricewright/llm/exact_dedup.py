"""Exact deduplication that shuffles only the texts that are likely to be duplicates.

Each partition sends its sorted, Golomb-coded fingerprints, a few bytes per document, to the owner of each
fingerprint range. Owners reply with a bitmap of the fingerprints they received more than once. Only these
duplicate candidates are shuffled and compared byte by byte.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricewright.execution import task_count, temporary_folder
from pricewright.llm import golomb
from pricewright.llm.frames import (
    ROW_COL,
    ascii_lower,
    doc_id,
    checkpoint_and_cleanup,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from pricewright.operators.lookup import lookup
from pricewright.sources import storage

MESSAGE_SCHEMA = "sender int, owner int, code binary"
FINGERPRINTS_PER_OWNER = 4_000_000


def find_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of the normalised text for every row.

    Texts are compared byte by byte after ASCII lower-casing; null is treated as empty. Exactly one row per group is
    kept, even if rows are repeated: the one with the largest id, with null ids sorting lowest. Other columns are
    ignored. `false_positive_rate` is the fraction of unique texts shuffled unnecessarily and does not affect results.
    """
    marked_df = _mark_duplicates(
        documents, struct(doc_id()).alias(ROW_COL), false_positive_rate
    )
    return unwrap_row(marked_df, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return unwrap_row(
        _mark_duplicates(documents, wrap_row(), false_positive_rate).filter("kept")
    )


@dataclass(frozen=True)
class Exchange:
    """Fingerprint exchange that range-partitions `[0, owners * span)` into `span` consecutive values per owner."""

    owners: int
    span: int

    @classmethod
    def sized_for(cls, documents: DataFrame, false_positive_rate: float) -> "Exchange":
        num_documents = documents.count()
        num_owners = max(
            task_count(documents.sparkSession), num_documents // FINGERPRINTS_PER_OWNER
        )
        return cls(
            num_owners, int(num_documents / false_positive_rate / num_owners) + 1
        )

    def fingerprints(self, digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(digests), "<i8")[::4] % (self.owners * self.span)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's messages to the owners. Each fingerprint is sent at most twice."""
        fingerprints_by_sender = {}
        for batch in batches:
            fingerprints_by_sender.setdefault(batch["sender"][0].as_py(), []).append(
                self.fingerprints(_sha256_digests(batch["text"]))
            )
        for sender, chunks in fingerprints_by_sender.items():
            distinct, counts = np.unique(np.concatenate(chunks), return_counts=True)
            owner_ids, values = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), self.span
            )
            owners, starts = np.unique(owner_ids.astype(np.int32), return_index=True)
            codes = [golomb.encode(chunk) for chunk in np.split(values, starts[1:])]
            yield pa.record_batch(
                {"sender": np.full_like(owners, sender), "owner": owners, "code": codes}
            )

    def cleared(self, replies_uri: str, sender: int) -> np.ndarray:
        """Return the globally unique fingerprints of `sender`, in ascending order."""
        file_system, path = storage.get_arrow_filesystem(
            f"{replies_uri}/sender={sender}"
        )
        unique = [np.empty(0, np.int64)]
        if file_system.get_file_info(path).type != FileType.NotFound:
            for reply in pq.read_table(
                path, filesystem=file_system, use_threads=False
            ).to_pylist():
                values = golomb.decode(reply["code"]) + reply["owner"] * self.span
                unique.append(
                    values[
                        np.unpackbits(
                            np.frombuffer(reply["bitmap"], np.uint8), count=len(values)
                        )
                        == 0
                    ]
                )
        return np.sort(np.concatenate(unique))

    def screen(
        self, replies_uri: str, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Yield the `sha256` and `suspect` flag for batches of senders and texts, reading replies once per sender."""
        for sender, sender_batches in groupby(
            batches, key=lambda batch: batch[0][0].as_py()
        ):
            unique = self.cleared(replies_uri, sender)
            for _, texts in sender_batches:
                digests = _sha256_digests(texts)
                fingerprints = self.fingerprints(digests)
                is_candidate = unique.searchsorted(
                    fingerprints, "left"
                ) == unique.searchsorted(fingerprints, "right")
                columns = {
                    "sha256": [digest.hex() for digest in digests],
                    "suspect": is_candidate,
                }
                yield pa.record_batch(columns).to_struct_array()


def answer(messages: pa.Table) -> pa.Table:
    """Build an owner's replies. Tasks are stateless, so each duplicate bitmap is returned with the code it indexes."""
    received = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in received])[:-1]
    )
    return messages.append_column(
        "bitmap", pa.array([np.packbits(mask).tobytes() for mask in masks])
    )


def flag_duplicate_candidates(
    documents: DataFrame, payload_col: Column, false_positive_rate: float
) -> DataFrame:
    """Run the fingerprint exchange. `normalised` holds the text of duplicate candidates and is null otherwise.

    A row is a candidate unless its partition's replies mark it as unique, so the result stays exact even if the
    second scan of `documents` partitions the rows differently from the first.
    """
    spark = documents.sparkSession
    exchange = Exchange.sized_for(documents, false_positive_rate)
    df = documents.select(
        payload_col, doc_id(), text_or_empty(), spark_partition_id().alias("sender")
    )
    messages = df.select("sender", "text").mapInArrow(exchange.send, MESSAGE_SCHEMA)
    replies = messages.groupBy("owner").applyInArrow(
        answer, f"{MESSAGE_SCHEMA}, bitmap binary"
    )
    with temporary_folder(spark, "duplicate-bitmaps") as temp_dir:
        replies.repartition("sender").write.partitionBy("sender").parquet(temp_dir)
        replies_uri = storage.qualify_path(spark, temp_dir)

        @arrow_udf("sha256 string, suspect boolean")
        def screen(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            return exchange.screen(replies_uri, batches)

        flagged_df = df.withColumn("screened", screen("sender", "text")).select(
            ROW_COL,
            struct("doc_id", xxhash64("text"), monotonically_increasing_id()).alias(
                "precedence"
            ),
            col("screened.sha256").alias("text_sha256"),
            when(
                col("screened.suspect"), ascii_lower(col("text")).cast("binary")
            ).alias("normalised"),
        )
        return checkpoint_and_cleanup(flagged_df)


def _mark_duplicates(
    documents: DataFrame, payload_col: Column, false_positive_rate: float
) -> DataFrame:
    df = flag_duplicate_candidates(documents, payload_col, false_positive_rate)
    candidates = df.filter("normalised IS NOT NULL")
    groups = candidates.groupBy(
        "text_sha256", col("normalised").alias("shared_text")
    ).agg(F.max("precedence").alias("keeper"), count("*").alias("group_size"))
    verified_df = lookup(
        candidates, groups, "text_sha256", "precedence", "inner"
    ).filter("normalised = shared_text")
    unique_df = df.filter("normalised IS NULL").withColumns(
        {"keeper": col("precedence"), "group_size": lit(1)}
    )
    return unique_df.unionByName(verified_df, allowMissingColumns=True).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("precedence") == col("keeper")}
    )


def _sha256_digests(texts: pa.Array) -> list[bytes]:
    return [
        hashlib.sha256(text.as_py().lower()).digest()
        for text in texts.cast(pa.large_binary())
    ]
