"""Dense text embeddings: TF-IDF weights projected onto their leading singular vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, posexplode

from pricewright.execution import run_concurrently, materialize
from pricewright.operators.listing_features import TEXT_COL
from pricewright.operators.svd import SvdBasis, fit_svd
from pricewright.operators.tfidf import Vocabulary, fit_vocabulary
from pricewright.sources.versions import require_complete_save, saving_together

# Column holding each text's in-vocabulary terms, as encoded by `Vocabulary.pack`.
PACKED_TERMS_COL = "packed_terms"


@dataclass(frozen=True)
class TextSettings:
    """The vocabulary size and embedding dimension."""

    max_terms: int
    components: int


# The main embedding uses all words; the second, smaller one is fitted with stop words removed.
ALL_WORDS_SETTINGS = TextSettings(max_terms=50_000, components=128)
CONTENT_WORDS_SETTINGS = TextSettings(max_terms=5_000, components=50)


@dataclass(frozen=True)
class TextEmbedder:
    """A fitted vocabulary and SVD basis that map text into the embedding space of the training catalog."""

    vocabulary: Vocabulary
    basis: SvdBasis

    def embed(self, df: DataFrame) -> DataFrame:
        """Replace the text column with `text_vec`, without a shuffle. Text with no in-vocabulary terms maps to zeros."""
        return self.expand(_pack_text(self.vocabulary, df))

    def expand(self, df: DataFrame) -> DataFrame:
        """Replace `PACKED_TERMS_COL` with its embedding, `text_vec`."""
        return df.withColumn("text_vec", self.vector(df.sparkSession)).drop(
            PACKED_TERMS_COL
        )

    def vector(self, spark: SparkSession, terms_col: str = PACKED_TERMS_COL) -> Column:
        """Return the embedding of a column of packed terms."""
        return self.basis.project(spark, col(terms_col), self.vocabulary.unpacker())

    def save(self, spark: SparkSession, path: str) -> None:
        with saving_together(spark, path, "text embedder"):
            run_concurrently(
                spark,
                lambda: self.vocabulary.save(spark, f"{path}/vocabulary"),
                lambda: self.basis.save(spark, f"{path}/basis"),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextEmbedder":
        require_complete_save(spark, path, "text embedder")
        artifacts = run_concurrently(
            spark,
            lambda: Vocabulary.load(spark, f"{path}/vocabulary"),
            lambda: SvdBasis.load(spark, f"{path}/basis"),
        )
        return cls(*artifacts)


def fit_and_embed(
    df: DataFrame,
    settings: TextSettings,
    stop_words: Sequence[str] = (),
    fit_filter: Column | None = None,
) -> tuple[TextEmbedder, DataFrame]:
    """Fit on the rows matching `fit_filter` (all by default) and embed every row without tokenizing it again."""
    embedder, packed_df = fit_and_pack(df, settings, stop_words, fit_filter)
    return embedder, embedder.expand(packed_df)


def fit_and_pack(
    df: DataFrame,
    settings: TextSettings,
    stop_words: Sequence[str] = (),
    fit_filter: Column | None = None,
) -> tuple[TextEmbedder, DataFrame]:
    """Fit like `fit_and_embed`, but output `PACKED_TERMS_COL` instead of `text_vec`.

    Packed terms are much smaller than the embedding, so run joins before calling `expand`.
    """
    fit_filter = lit(True) if fit_filter is None else fit_filter
    vocabulary = fit_vocabulary(df.filter(fit_filter), settings.max_terms, stop_words)
    packed_df = materialize(_pack_text(vocabulary, df))
    squared_column_norms = (
        vocabulary.table["total_count"].to_numpy()
        * vocabulary.table["idf"].to_numpy() ** 2
    )
    basis = fit_svd(
        packed_df.filter(fit_filter).select(PACKED_TERMS_COL),
        squared_column_norms,
        settings.components,
        unpack=vocabulary.unpacker(),
    )
    return TextEmbedder(vocabulary, basis), packed_df


def singular_values(df: DataFrame, settings: TextSettings) -> DataFrame:
    """Return `(component, singular_value, cumulative_share)` for the TF-IDF matrix.

    `cumulative_share` is the fraction of the matrix's squared Frobenius norm captured up to each component.
    """
    embedder, packed_df = fit_and_pack(df.select(TEXT_COL), settings)
    embedded_df = embedder.expand(packed_df.filter(length(PACKED_TERMS_COL) > 0))
    component_stats_df = (
        embedded_df.select(posexplode("text_vec"))
        .groupBy("pos")
        .agg(F.sum(col("col") ** 2), count("*"))
    )
    squared_values = np.zeros(settings.components)
    n_texts = 0
    for component, sum_of_squares, n_texts in component_stats_df.collect():
        squared_values[component] = sum_of_squares
    squared_values = np.sort(squared_values)[::-1]
    spectrum = {
        "component": np.arange(settings.components, dtype=np.int32),
        "singular_value": np.sqrt(squared_values),
        "cumulative_share": (squared_values.cumsum() / max(n_texts, 1)).clip(max=1),
    }
    return df.sparkSession.createDataFrame(pa.table(spectrum))


def _pack_text(vocabulary: Vocabulary, df: DataFrame) -> DataFrame:
    return vocabulary.pack(df, PACKED_TERMS_COL).drop(TEXT_COL)
