"""Small synthetic corpora for testing the corpus operators."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pricewright.llm.tokenizing import default_tokenizer_path

TEXT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ki", "ho"],
    "bb": ["str", "ung", "sch", "ber", "öst", "ech", "tz"],
    "cc": ["да", "не", "ро", "ви", "ст", "ку", "ль"],
}
# Names that collide with the operators' intermediate and output columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "size",
    "count",
    "score",
    "kept",
    "found",
    "match",
    "sender",
    "salt",
    "words",
    "key_id",
    "set",
    "digest",
    "n_shingles",
    "length",
    "start",
    "copies",
    "target",
    "language",
    "statistics",
    "quality",
    "vector",
    "number",
    "stays",
    "Host",
    "a.b",
    "c`d",
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA, parts: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def random_words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, language))


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def encode_token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
