"""Full-text statistics, transformed to be approximately normally distributed within a class of texts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pricewright.batches import from_matrix
from pricewright.llm.words import Words, to_byte_buffer, iter_slices

PROSE_PUNCTUATION = ".,;:?'\"()-"
# Approximate fraction of bytes in each character class for plain prose.
PRIOR_CHARACTER_RATIOS = {
    string.ascii_uppercase: 0.02,
    string.digits: 0.005,
    PROSE_PUNCTUATION: 0.03,
    "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION))): 0.002,
    "\n": 0.005,
}
# Pseudocounts of plain prose added to each text, so that short texts do not produce extreme ratios.
PRIOR_BYTES, PRIOR_WORDS, PRIOR_LINES = 60, 10, 2
# Keeps ratios away from 0 and 1, where their logits would depend only on text length.
LOGIT_EPSILON = 0.01


def text_statistics(text: Column) -> Column:
    """Return a vector of finite length, character-class and repetition features for a non-null text."""

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [
                    _compute_statistics(texts[row_slice])
                    for row_slice in iter_slices(texts)
                ]
            )
        )

    return statistics_udf(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    buffer, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [
            np.bincount(buffer[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    n_bytes = np.diff(offsets)
    char_features = [
        _smoothed_logit(
            histograms[:, list(char_class.encode())].sum(axis=1),
            n_bytes,
            prior_ratio,
            PRIOR_BYTES,
        )
        for char_class, prior_ratio in PRIOR_CHARACTER_RATIOS.items()
    ]

    words = Words.split(pc.ascii_lower(texts))
    lines = Words.split(texts, b"\r\n")
    n_words, doc_indices = words.counts, words.owners
    is_short = pc.binary_length(words.vocabulary).to_numpy()[words.codes] <= 3
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    n_distinct_words, top_word_count = _repetition_stats(words)
    n_distinct_lines, _ = _repetition_stats(lines)
    return np.column_stack(
        [
            np.log(n_words + PRIOR_WORDS),
            np.log((n_bytes + PRIOR_BYTES) / (n_words + PRIOR_WORDS)),
            *char_features,
            _smoothed_logit(
                np.bincount(doc_indices[is_short], minlength=len(texts)),
                n_words,
                0.4,
                PRIOR_WORDS,
            ),
            _smoothed_logit(
                np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=len(texts)),
                n_words,
                0.005,
                PRIOR_WORDS,
            ),
            _smoothed_logit(n_distinct_words, n_words, 0.7, PRIOR_WORDS),
            _smoothed_logit(top_word_count, n_words, 0.06, PRIOR_WORDS),
            _smoothed_logit(
                lines.counts - n_distinct_lines, lines.counts, 0.01, PRIOR_LINES
            ),
        ]
    )


def _repetition_stats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct words and the count of its most frequent word."""
    doc_word_keys, counts = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, doc_word_keys >> 32, counts)
    return np.bincount(doc_word_keys >> 32, minlength=len(max_counts)), max_counts


def _smoothed_logit(
    counts: np.ndarray, totals: np.ndarray, prior_ratio: float, prior_weight: int
) -> np.ndarray:
    ratio = (counts + prior_ratio * prior_weight) / (totals + prior_weight)
    return np.log((ratio + LOGIT_EPSILON) / (1 - ratio + LOGIT_EPSILON))
