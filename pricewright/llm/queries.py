"""Predefined queries that run the corpus operators on the `documents`, `labels`, `pages` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from pricewright.execution import make_scratch_path
from pricewright.llm.exact_dedup import find_exact_duplicates
from pricewright.llm.jaccard_join import jaccard_components
from pricewright.llm.language_id import LanguageModel
from pricewright.llm.licenses import scan_licenses
from pricewright.llm.mixing import plan_mix
from pricewright.llm.packing import chunk_documents, pack_chunks
from pricewright.llm.quality import classify_quality
from pricewright.llm.token_files import read_token_files, write_token_files
from pricewright.llm.tokenizing import default_tokenizer_path
from pricewright.llm.top_k import exact_top_k, quantize
from pricewright.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from pricewright.sources.tables import table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIX_PARAMS = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, with one of four folds (`held_out`) excluded from training."""
    documents = _read_documents(spark, data_dir)
    predictions_df = LanguageModel.fit(documents.filter(_fold_id(4) != 2)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id",
        _fold_id(4).eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages", ",").alias("languages"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by exact phrase match or similarity to a standard notice."""
    return scan_licenses(_read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(_read_documents(spark, data_dir), width=4, threshold=0.85)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, default_tokenizer_path(), end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    verdicts_df = apply_url_rules(
        spark.read.parquet(table_path(data_dir, "pages")), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top five inner-product neighbours of each vector whose id is divisible by 50."""
    vectors_df = quantize(spark.read.parquet(table_path(data_dir, "embeddings")))
    return exact_top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return plan_mix(_read_documents(spark, data_dir), **MIX_PARAMS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return packing_layout(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with the labels of one of three folds (`held_out`) excluded from training."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(_fold_id(3) != 1)
    scored_df = classify_quality(_read_documents(spark, data_dir), labels)
    return scored_df.select(
        "doc_id", _fold_id(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Chunk and pack `documents`, replacing each chunk's token ids with a checksum."""
    chunks_df = chunk_documents(documents, default_tokenizer_path(), end_id=1)
    return pack_chunks(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    """Hash `doc_id` to a fold. A null id yields null, so the row is in neither the training nor the holdout set."""
    return crc32(col("doc_id").cast("string")) % n_folds
