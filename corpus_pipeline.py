"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output. All stages but the last return
rows of `docs` with their columns unchanged, and empty input yields empty output. Stages that send text to Python
workers leave the session's Arrow batch size lowered because their plans are evaluated lazily; `run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import make_scratch_path
from pricewright.llm.exact_dedup import drop_exact_duplicates
from pricewright.llm.frames import ARROW_BATCH_BYTES_CONF, limit_arrow_batch_size
from pricewright.llm.jaccard_join import drop_near_duplicates
from pricewright.llm.language_id import LanguageModel
from pricewright.llm.mixing import mix_sources
from pricewright.llm.queries import MIX_PARAMS, packing_layout
from pricewright.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that are null, have no letters or match no language."""
    limit_arrow_batch_size(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, ignoring ASCII case, and keep the row with the largest id."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles and keep each cluster's smallest id."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source, including null, gets its target share of the words."""
    return mix_sources(docs, **MIX_PARAMS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including repeated ones, into 2,048-token sequences. Returns one row per document chunk."""
    limit_arrow_batch_size(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each stage's output to the shared directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, original_batch_bytes)
    return docs
