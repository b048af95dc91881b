"""Language identification with support for multilingual documents.

Each word's likelihood per language is computed from its byte n-grams. Expectation-maximisation then estimates the
document's language proportions, and penalised likelihood selects the languages that are present.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from pricewright.llm.frames import (
    create_broadcast_table,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from pricewright.llm.language_mixture import (
    compute_confidence,
    infer_proportions,
    sum_by_text,
)
from pricewright.llm.words import SLICE_BYTES, Words, to_byte_buffer, iter_slices

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)

MAX_NGRAM_ORDER = 4
# Byte unigrams and bigrams index the lower half directly. Longer n-grams are hashed into the upper half.
NUM_HASH_BUCKETS = 2 << 16
# The model is broadcast and takes 0.5 MB per language.
MAX_LANGUAGES = 512
# Cap on a word's log-likelihood ratio against a language, in nats, so that one outlier cannot add a language.
MAX_EVIDENCE = 8.0
LANGUAGE_PENALTY = 4.0
NON_LETTER_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
# 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. `log_frequencies` has one row per entry in `languages` and one column per hash bucket."""

    languages: tuple[str, ...]
    log_frequencies: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, documents_per_language: int = 20_000
    ) -> "LanguageModel":
        """Fit the model on the n-gram counts of each full `text` by `lang`. Rows with no label or no words are ignored.

        Languages with more than `documents_per_language` rows are downsampled to roughly that many by hashing
        the text.
        """
        labelled_df = labelled_df.select(
            col("lang").cast("string"), text_or_empty()
        ).dropna()
        doc_counts = (
            labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        sample_rates = [
            {
                "lang": lang,
                "language": index,
                "share": documents_per_language / doc_count,
            }
            for index, (lang, doc_count) in enumerate(doc_counts)
        ]
        sample_rates = create_broadcast_table(
            labelled_df.sparkSession,
            sample_rates,
            "lang string, language int, share double",
        )
        sampled_df = labelled_df.join(sample_rates, "lang").filter(
            pmod(xxhash64("text"), lit(2**40)) / 2**40 < col("share")
        )
        ngram_counts = sampled_df.select("language", "text").mapInArrow(
            _count_ngrams, "cell int, n long"
        )
        ngram_counts = ngram_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

        counts = np.zeros((len(doc_counts), NUM_HASH_BUCKETS), np.float32)
        counts.flat[ngram_counts["cell"].to_numpy()] = ngram_counts["n"].to_numpy()
        observed = np.flatnonzero(counts.any(axis=1))
        totals = counts[observed].sum(axis=1, keepdims=True)
        # Use the same smoothing term for all languages so that an unseen n-gram favours none of them.
        smoothing = 0.5 / totals.max(initial=1)
        return cls(
            tuple(doc_counts[index].lang for index in observed),
            np.log(counts[observed] / totals + smoothing),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the `languages` of each full `text` and their `proportions` of its words, in descending order.

        `lang_pred` is the dominant language, with ties broken alphabetically. `score` is the product of its proportion,
        the confidence in the language set and the fraction of byte bigrams seen in training, so an unknown script
        scores near 0. Texts that are null or have no letters get `und`, score 0 and no languages, as do all texts if
        the model is empty. Rows are scored independently, without a shuffle.
        """
        predictions = documents.select(
            wrap_row(), self._prediction(documents).alias("found")
        ).select("*", "found.*")
        return unwrap_row(predictions, "lang_pred", "score", "languages", "proportions")

    def keep_identified(
        self, documents: DataFrame, min_score: float = 1 / 3
    ) -> DataFrame:
        """Keep the rows that `identify` scores above `min_score`, or all rows with a letter if the model is empty."""
        if not self.languages:
            return documents.filter(text_or_empty().rlike(r"\p{L}"))
        return documents.filter(self._prediction(documents)["score"] > min_score)

    def _prediction(self, documents: DataFrame) -> Column:
        languages = self.languages
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            self.log_frequencies
        )
        chunk_bytes = SLICE_BYTES * 4 // max(len(languages), 4)

        @arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _predict(texts[chunk], languages, broadcast_model.value)
                    for chunk in iter_slices(texts, chunk_bytes)
                ]
            )

        return predict(text_or_empty())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts, keyed by flat index into the model's language-by-bucket matrix."""
    counts = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_slices(texts):
                words = _split_words(texts[chunk])
                buckets_by_order, lengths = _hash_ngrams(words.vocabulary)
                weights = np.repeat(np.bincount(words.codes), lengths)
                bucket_counts = sum(
                    np.bincount(buckets, weights, NUM_HASH_BUCKETS)
                    for buckets in buckets_by_order
                )
                counts[language] = counts.get(language, 0) + bucket_counts.astype(
                    np.int64
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {"cell": language * NUM_HASH_BUCKETS + buckets, "n": bucket_counts[buckets]}
        )


def _predict(
    texts: pa.Array, languages: tuple[str, ...], log_frequencies: np.ndarray
) -> pa.StructArray:
    labels = pa.array([*languages, UNDETERMINED])
    proportions = np.zeros((len(texts), len(labels)))
    score = np.zeros(len(texts))
    is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    if is_scorable.any():
        words = _split_words(texts.filter(is_scorable))
        likelihoods, word_coverage = _score_words(words.vocabulary, log_frequencies)
        likelihoods = likelihoods.take(words.codes, axis=1)
        mixture = infer_proportions(likelihoods, words.counts, LANGUAGE_PENALTY)
        proportions[is_scorable, :-1] = mixture.T
        coverage = sum_by_text(word_coverage[words.codes], words.counts) / words.counts
        score[is_scorable] = (
            mixture.max(axis=0)
            * compute_confidence(likelihoods, words.counts, mixture > 0)
            * coverage
        )

    order = np.argsort(-proportions, axis=1, kind="stable")
    proportions = np.take_along_axis(proportions, order, axis=1)
    is_present = proportions > 0
    offsets = np.append(0, is_present.sum(axis=1).cumsum())
    columns = {
        "lang_pred": labels.take(np.where(is_scorable, order[:, 0], len(languages))),
        "score": score.clip(0, 1),
        "languages": pa.ListArray.from_arrays(offsets, labels.take(order[is_present])),
        "proportions": pa.ListArray.from_arrays(offsets, proportions[is_present]),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), NON_LETTER_BYTES)


def _score_words(
    vocabulary: pa.Array, log_frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's likelihoods (language by word) relative to its maximum, and its fraction of known bigrams."""
    buckets_by_order, lengths = _hash_ngrams(vocabulary)
    is_known = log_frequencies.max(axis=0) > log_frequencies.min()
    # N-grams of different orders overlap, so their log-likelihoods are averaged.
    byte_scores = sum(
        log_frequencies.take(buckets, axis=1) for buckets in buckets_by_order
    )
    word_scores = (
        np.add.reduceat(byte_scores, np.cumsum(lengths) - lengths, axis=1)
        / MAX_NGRAM_ORDER
    )
    likelihoods = np.exp(
        np.maximum(word_scores - word_scores.max(axis=0), -MAX_EVIDENCE)
    )
    return likelihoods, sum_by_text(is_known[buckets_by_order[1]], lengths) / lengths


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n-gram order, the bucket of the n-gram ending at each byte of each word and its trailing space.

    Also returns the number of such positions per word. N-grams that start before their word are padded with spaces.
    """
    data, offsets = to_byte_buffer(vocabulary)
    space = np.uint32(ord(" "))
    shifted = ngrams = np.insert(data, offsets[1:], space).astype(np.uint32)
    starts = offsets[:-1] + np.arange(len(vocabulary))
    buckets_by_order = []
    for order in range(1, MAX_NGRAM_ORDER + 1):
        buckets_by_order.append(
            (
                ngrams
                if order <= 2
                else (ngrams * HASH_MULTIPLIER >> 16) + NUM_HASH_BUCKETS // 2
            ).astype(np.intp)
        )
        shifted = np.roll(shifted, 1)
        shifted[starts] = space
        ngrams = ngrams << 8 | shifted
    return buckets_by_order, np.diff(offsets) + 1
