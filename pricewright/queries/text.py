"""Feature extraction queries for listing text."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import materialize, make_scratch_path, repartition_if_small
from pricewright.operators.alignment import (
    align_features,
    first_per_product,
    union_splits,
)
from pricewright.operators.listing_features import (
    NUMERIC_FEATURES,
    TEXT_COL,
    with_numeric_features,
    with_pack_features,
)
from pricewright.operators.scaling import standardize_columns
from pricewright.operators.text_embedding import (
    ALL_WORDS_SETTINGS,
    CONTENT_WORDS_SETTINGS,
    TextEmbedder,
    fit_and_embed,
    singular_values,
)
from pricewright.operators.tfidf import Vocabulary, fit_vocabulary, find_frequent_terms
from pricewright.plans.text_features import build_text_features
from pricewright.queries.inputs import load_combined_catalog, stop_words
from pricewright.schemas import LISTING_ID_COLUMNS
from pricewright.sources.tables import load_table


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract text length, word and digit counts, pack quantity, weight and volume for train and test listings."""
    return with_numeric_features(
        repartition_if_small(load_combined_catalog(spark, tables_dir))
    ).select(*LISTING_ID_COLUMNS, *NUMERIC_FEATURES)


def pack_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract brand candidate, piece count, multipack flag and log-scaled weight and volume for training listings."""
    return with_pack_features(_load_texts(spark, tables_dir)).drop(TEXT_COL)


def standardize_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the training listings' numeric features to z-scores, preserving nulls."""
    features_df = materialize(
        with_numeric_features(_load_texts(spark, tables_dir)).drop(TEXT_COL)
    )
    return standardize_columns(features_df, list(NUMERIC_FEATURES))


def align_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each listing to the numeric features of its product's first training listing, defaulting to zeros."""
    features_df = materialize(
        first_per_product(
            with_numeric_features(_load_texts(spark, tables_dir)).drop(TEXT_COL)
        )
    )
    aligned_df = align_features(
        load_combined_catalog(spark, tables_dir), features_df.drop("line_no")
    )
    return aligned_df.select(*LISTING_ID_COLUMNS, "found", *NUMERIC_FEATURES)


def text_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the main vocabulary of unigrams and bigrams, with their inverse document frequencies."""
    vocabulary = fit_vocabulary(
        _load_texts(spark, tables_dir), ALL_WORDS_SETTINGS.max_terms
    )
    vocabulary.save(spark, make_scratch_path(spark, "vocabulary"))
    return vocabulary.to_frame(spark)


def stop_word_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the smaller vocabulary, which excludes stop words."""
    return fit_vocabulary(
        _load_texts(spark, tables_dir),
        CONTENT_WORDS_SETTINGS.max_terms,
        stop_words(spark, tables_dir),
    ).to_frame(spark)


def approx_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 5,000 terms with approximate counts, for corpora with too many rare bigrams to shuffle."""
    return find_frequent_terms(_load_texts(spark, tables_dir), 5000)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training TF-IDF matrix in long format, L2-normalized per listing."""
    texts_df = _load_texts(spark, tables_dir)
    return fit_vocabulary(texts_df, ALL_WORDS_SETTINGS.max_terms).term_weights(texts_df)


def tfidf_test_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for the test listings using the saved and reloaded training vocabulary."""
    vocabulary_dir = make_scratch_path(spark, "vocabulary")
    fit_vocabulary(_load_texts(spark, tables_dir), ALL_WORDS_SETTINGS.max_terms).save(
        spark, vocabulary_dir
    )
    return (
        Vocabulary.load(spark, vocabulary_dir)
        .weigh(_load_texts(spark, tables_dir, "catalog_test"))
        .drop(TEXT_COL, "term_counts")
    )


def text_singular_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the TF-IDF matrix's singular value for each component of the main text embedding."""
    return singular_values(_load_texts(spark, tables_dir), ALL_WORDS_SETTINGS)


def text_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the embedder on training text and embed both splits; the test split uses the saved and reloaded model."""
    embedder_dir = make_scratch_path(spark, "text-embedder")
    embedder, train_df = fit_and_embed(
        _load_texts(spark, tables_dir), ALL_WORDS_SETTINGS
    )
    embedder.save(spark, embedder_dir)
    return union_splits(
        train_df,
        TextEmbedder.load(spark, embedder_dir).embed(
            _load_texts(spark, tables_dir, "catalog_test")
        ),
    )


def stop_word_text_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the training listings' secondary, lower-dimensional embedding, which excludes stop words."""
    return fit_and_embed(
        _load_texts(spark, tables_dir),
        CONTENT_WORDS_SETTINGS,
        stop_words(spark, tables_dir),
    )[1]


def baseline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the training listings' numeric features and main text embedding, along with the fitted state."""
    listings_df = union_splits(_load_texts(spark, tables_dir))
    return build_text_features(
        listings_df, make_scratch_path(spark, "text-features")
    ).drop("split")


def _load_texts(
    spark: SparkSession, tables_dir: str, table_name: str = "catalog_train"
) -> DataFrame:
    return repartition_if_small(
        load_table(spark, tables_dir, table_name).select(
            "line_no", "sample_id", TEXT_COL
        )
    )
