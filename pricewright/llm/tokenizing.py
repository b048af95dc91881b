"""Encode full texts as token ids using a `tokenizers` definition file.

A byte-level BPE tokenizer never merges across word boundaries, and words repeat heavily in a corpus.
Texts are therefore split at word boundaries, each distinct word is encoded once, and workers cache the results
for later tasks. The ids match those from encoding each text whole, which is the fallback for other tokenizers.
"""

import json
import os
import re
import string
from itertools import compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricewright.llm.words import (
    WHITESPACE_BYTES,
    Words,
    to_byte_buffer,
    to_bytes_list,
    from_byte_buffer,
    byte_isin,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each cached word costs about 130 bytes per worker. Uncached words are re-encoded when they reappear.
MAX_REMEMBERED_WORDS = 150_000
MAX_CACHED_WORD_BYTES = 24
SPLIT_PUNCTUATION = ".,"
WORDS_PER_STRING = 128
STRINGS_PER_CALL = 128
# Final UTF-8 bytes of the non-ASCII whitespace characters.
WHITESPACE_TRAILING_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE definition under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that workers do not need access to `path`."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer_bc: Broadcast) -> "TextEncoder":
    """Return this worker's encoder for a broadcast tokenizer, cached for the lifetime of the broadcast."""
    if "encoder" not in tokenizer_bc.value:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_bc.value["encoder"] = TextEncoder(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["encoder"]


class TextEncoder:
    """Encodes texts without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_byte_lengths(json.loads(definition))
        self.remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the `len(texts) + 1` text offsets."""
        if self.token_bytes is None:
            ids, offsets = self._encode_whole(texts.to_pylist())
        else:
            words = _pretokenize(texts)
            is_repeated = np.bincount(words.codes) > 1
            encoded = pa.array(
                self._encode_words(to_bytes_list(words.vocabulary), is_repeated),
                pa.large_binary(),
            )
            data, byte_offsets = to_byte_buffer(encoded.take(words.codes))
            ids = data.view(TOKEN_ID_DTYPE)
            offsets = byte_offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        for i in range(0, len(texts), STRINGS_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[i : i + STRINGS_PER_CALL], add_special_tokens=False
            )
            parts += [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    def _encode_words(self, words: list[bytes], is_repeated: np.ndarray) -> list[bytes]:
        """Encode words, caching only those repeated within the chunk, since most distinct words never reappear."""
        cached = list(map(self.remembered.get, words))
        encoded = self._encode_new(
            [word.decode() for word, ids in zip(words, cached) if ids is None]
        )
        cacheable = (
            word
            for word in compress(words, is_repeated)
            if word in encoded and len(word) <= MAX_CACHED_WORD_BYTES
        )
        free_slots = MAX_REMEMBERED_WORDS - len(self.remembered)
        self.remembered.update(
            (word, encoded[word]) for word in islice(cacheable, free_slots)
        )
        return [ids or encoded[word] for word, ids in zip(words, cached)]

    def _encode_new(self, words: list[str]) -> dict[bytes, bytes]:
        """Encode uncached words.

        To reduce per-string overhead, words are concatenated wherever pre-tokenization would split them again.
        """
        joinable, standalone = [], []
        for word in words:
            (
                joinable if word[0] in " \n" and not word[-1].isspace() else standalone
            ).append(word)
        joined = [
            "".join(joinable[i : i + WORDS_PER_STRING])
            for i in range(0, len(joinable), WORDS_PER_STRING)
        ]
        ids, _ = self._encode_whole(joined + standalone)
        keys = [word.encode() for word in joinable + standalone]
        offsets = np.searchsorted(
            self.token_bytes[ids].cumsum(),
            np.cumsum([0, *map(len, keys)]),
            side="right",
        )
        return dict(
            zip(
                keys,
                to_bytes_list(from_byte_buffer(ids, offsets * TOKEN_ID_DTYPE.itemsize)),
            )
        )


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts into words.

    Splits before ASCII whitespace known to follow non-whitespace, and before `SPLIT_PUNCTUATION` that follows an
    ASCII letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = byte_isin(data, WHITESPACE_BYTES)
    may_end_space = (
        byte_isin(data, WHITESPACE_TRAILING_BYTES) & (np.roll(data, 1) <= 0xC2)
        | is_space
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~may_end_space[:-1]
    is_start[1:-1] |= byte_isin(data[1:], SPLIT_PUNCTUATION.encode()) & byte_isin(
        data[:-1], string.ascii_letters.encode()
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return Words.of(from_byte_buffer(data, starts), np.searchsorted(starts, offsets))


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer cannot encode word by word."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex"
    )
    if (
        definition["normalizer"]
        or not splits_words
        or pre_tokenizer["add_prefix_space"]
        or model.get("type") != "BPE"
    ):
        return None
    alters_words = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    spans_words = any(
        t["lstrip"]
        or t["rstrip"]
        or re.search(rf"[\s{SPLIT_PUNCTUATION}]", t["content"])
        for t in added_tokens
    )
    if (
        alters_words
        or spans_words
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
