"""Corpus queries against DuckDB, and the pipeline from end to end."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from pricewright.llm import frames, queries, queries_sql
from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import (
    encode_token_ids,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicates", "urls", "exact duplicates", "nearest vectors"],
)
def test_a_query_matches_its_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), run_sql(sql, tables))


@pytest.mark.parametrize(
    "query",
    [queries.license_notices, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_no_step_of_a_native_query_runs_python(spark, small_tables, monkeypatch, query):
    plans, materialize = [], frames.materialize

    def noting(rows):
        plans.append(get_physical_plan(rows))
        return materialize(rows)

    monkeypatch.setattr(frames, "materialize", noting)
    noting(query(spark, small_tables))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.source_mix, queries.packed_pieces],
    ids=lambda query: query.__name__,
)
def test_a_result_stays_whole_when_all_shuffle_files_are_lost_halfway(
    spark, small_tables, many_tasks, query
):
    context = spark.sparkContext
    result = query(spark, small_tables)
    parts = list(range(result.rdd.getNumPartitions()))
    whole = context.runJob(result.rdd, iter, parts)
    before = context.runJob(result.rdd, iter, parts[::2])
    env = context._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    assert Counter(before + context.runJob(result.rdd, iter, parts[1::2])) == Counter(
        whole
    )


def test_held_out_labels_never_reach_a_model(spark, small_tables, tmp_path):
    falsified = {
        "documents": ("lang", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)"),
        "labels": (
            "quality",
            "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)",
        ),
    }
    for name, (column, value) in falsified.items():
        rows = spark.read.parquet(f"{small_tables}/{name}.parquet").withColumn(
            column, expr(value)
        )
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.document_languages, queries.quality_scores):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_tables))


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    draw = random.Random(13)
    clean = [
        (number, random_text(draw, 200, lang), lang, f"s{number % 4}")
        for number, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean += [
        (None, random_text(draw, 50), None, None),
        (40, random_text(draw, 30_000), "aa", "s0"),
    ]
    letterless = [
        (50, None, "aa", "s0"),
        (51, "", None, None),
        (52, "1 2 3", "bb", "s1"),
    ]
    copies = [(-1, clean[0][1].upper(), "aa", "s1"), clean[1]]
    near_copies = [
        (60, f"{clean[2][1]} kalo", "aa", "s0"),
        (61, f"nupa {clean[2][1]}", "aa", None),
    ]
    docs = with_conflicting_columns(
        table(spark, clean + letterless + copies + near_copies, DOCUMENT_SCHEMA)
    )

    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    *filtered, mixed, pieces = results
    for kept, expected in zip(
        filtered,
        (clean + copies + near_copies, clean + near_copies, clean),
        strict=True,
    ):
        assert Counter(row[:4] for row in kept) == Counter(expected)
    assert {row[:4] for row in mixed} <= set(clean)
    assert max(Counter(mixed).values()) == 2
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_token_ids(row.text, 1)) for row in mixed
    )


def test_the_pipeline_on_an_empty_table(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
