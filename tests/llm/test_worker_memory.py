"""Tests for the limits on executor memory usage outside the JVM heap."""

from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from pricewright.llm import tokenizing
from pricewright.llm.frames import ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES
from tests.llm.corpus import table


def test_encoder_caches_only_repeated_words_up_to_limit(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 2)
    encoder = tokenizing.TextEncoder(
        Path(tokenizing.default_tokenizer_path()).read_text()
    )
    text = "one lone red red tea tea box box"
    expected = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    for _ in range(2):
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == expected
        assert set(encoder.remembered) == {b" red", b" tea"}


def test_packing_limits_arrow_batch_size(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    try:
        corpus_pipeline.pack(spark, table(spark, [(1, "tea")]), "")
        texts_df = spark.range(2000, numPartitions=1).selectExpr(
            "repeat('a', 10000) AS text"
        )
        batch_sizes = [
            row.n for row in texts_df.mapInArrow(count_batch_rows, "n long").collect()
        ]
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    assert sum(batch_sizes) == 2000
    assert max(batch_sizes) <= MAX_BATCH_BYTES // 10_000 + 1
