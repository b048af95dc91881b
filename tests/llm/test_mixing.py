"""Tests for source mixing: per-source targets against a reference allocation, and systematic sampling guarantees."""

import math
import random
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from pricewright.llm import queries
from pricewright.llm.mixing import (
    STRATUM_COLS,
    _with_word_counts,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    collect_multiset,
    to_lowercase_bytes,
    table,
    with_conflicting_columns,
)

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, remaining_budget = {}, 1.5 * sizes.total()
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name], remaining_budget = (
                2 * sizes[name],
                remaining_budget - 2 * sizes[name],
            )
            del weights[name]
    return targets | {
        name: remaining_budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_valid_plan(plan_df, rows: list[tuple]) -> None:
    plan_by_id = {row.doc_id: row for row in plan_df.collect()}
    sizes = Counter()
    assert len(plan_by_id) == len(rows)
    for doc_id, text, source in rows:
        assert plan_by_id[doc_id].size == len(to_lowercase_bytes(text).split())
        sizes[source] += plan_by_id[doc_id].size
    for source, target in reference_targets(sizes).items():
        source_rows = [
            plan_by_id[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        expected_copies = target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot"] * 12 + ["B", "a", "", None, "é", "￿", "🙂"]
    rows = [
        (doc_id, "w x\v" * int(rng.lognormvariate(2, 1)), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return [
        *rows,
        (2000, None, "a"),
        (2001, "", "wordless"),
        (None, "long " * 200_000, "tome"),
    ]


def test_sampled_sizes_are_within_one_document_of_targets(spark, many_tasks, rows):
    for input_rows in (rows, rows[:-1]):
        assert_valid_plan(
            plan_mix(
                with_conflicting_columns(table(spark, input_rows, SOURCE_TEXT_SCHEMA)),
                **queries.MIX_PARAMS,
            ),
            input_rows,
        )


def test_plan_is_deterministic_and_varies_with_seed(spark, rows):
    baseline = collect_multiset(
        plan_mix(table(spark, rows[:-1], SOURCE_TEXT_SCHEMA), **queries.MIX_PARAMS)
    )
    assert baseline == collect_multiset(
        plan_mix(
            table(spark, rows[-2::-1], SOURCE_TEXT_SCHEMA, parts=7),
            **queries.MIX_PARAMS,
        )
    )
    assert baseline != collect_multiset(
        plan_mix(
            table(spark, rows[:-1], SOURCE_TEXT_SCHEMA), **queries.MIX_PARAMS, seed=1
        )
    )


def test_mix_matches_planned_copy_counts(spark, rows):
    docs_df = with_conflicting_columns(table(spark, rows[:-1], SOURCE_TEXT_SCHEMA))
    mixed_df = mix_sources(docs_df, **queries.MIX_PARAMS)
    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(
        {
            (row.doc_id,): row.copies
            for row in plan_mix(docs_df, **queries.MIX_PARAMS).collect()
        }
    )
    assert collect_multiset(mixed_df, "doc_id") == planned_copies


def test_supports_named_weights_and_duplicate_rows(spark):
    rows = (
        [(1, "a b", "web")] * 100 + [(2, "c", None)] * 50 + [(3, "d", "unlisted")] * 50
    )
    mixed_df = mix_sources(
        table(spark, rows, SOURCE_TEXT_SCHEMA), {"web": 1, None: 3}, share=0.5
    )
    assert collect_multiset(mixed_df, "doc_id") == {(1,): 25, (2,): 100}


def test_documents_with_null_ids_are_spread_across_strata(spark):
    docs_df = table(
        spark, [(None, f"text {i}", "web") for i in range(2000)], SOURCE_TEXT_SCHEMA
    )
    assert (
        max(collect_multiset(_with_word_counts(docs_df), *STRATUM_COLS).values()) < 50
    )
    assert collect_multiset(plan_mix(docs_df, **queries.MIX_PARAMS), "copies") == {
        (1,): 1000,
        (2,): 1000,
    }


def test_handles_empty_input(spark):
    assert plan_mix(table(spark, [], SOURCE_TEXT_SCHEMA), [1]).collect() == []


def test_source_mix_query_returns_valid_plan(spark, tables):
    columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    assert_valid_plan(
        queries.source_mix(spark, tables),
        list(zip(columns["doc_id"], columns["text"], columns["source"])),
    )
