"""Batches of texts as bytes and as numbered words, for use inside tasks.

Work that depends only on the word, such as hashing or encoding it, is then done once for each distinct word.
"""

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this size, which bounds a task's memory. A longer text stays whole.
SLICE_BYTES = 2 << 20
WHITESPACE_BYTES = b" \t\n\v\f\r"


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, none of them null, and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `as_bytes`, as a binary array that shares the memory of `content`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """The values of a binary array, several times faster than by `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of `texts` that hold about `size` bytes each. Their working memory is released at the end."""
    starts = to_byte_buffer(texts)[1][:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    yield from (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would keep its peak size while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def byte_isin(content: np.ndarray, members: bytes) -> np.ndarray:
    """For each byte, whether it is among `members`."""
    return np.frombuffer(
        content.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """Text i consists of `vocabulary[code]` for the `codes` from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        numbered = words.dictionary_encode()
        return cls(offsets, numbered.indices.to_numpy(), numbered.dictionary)

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> "Words":
        """The longest stretches of each text without any of the ASCII `separators`."""
        content, offsets = to_byte_buffer(texts)
        inside = ~byte_isin(content, separators)
        continues = np.zeros(len(content) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        words_and_gaps = from_byte_buffer(
            content, np.append(np.column_stack([starts, ends]), len(content))
        )
        return cls.of(
            words_and_gaps.take(2 * np.arange(len(starts))),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each of `codes`, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
