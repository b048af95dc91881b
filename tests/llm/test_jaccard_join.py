"""Tests for the Jaccard similarity join and connected components against a brute-force, all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from pricewright.llm import frames, jaccard_join
from pricewright.llm.components import connected_components
from pricewright.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from pricewright.llm.shingles import find_singletons
from tests.llm.corpus import (
    collect_multiset,
    to_lowercase_bytes,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)


def reference_shingle_sets(rows: list[tuple], width: int) -> list[set]:
    word_lists = [to_lowercase_bytes(text).split() for _, text in rows]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]


def reference_classes(rows: list[tuple], width: int, threshold: float) -> Counter:
    shingle_sets, labels = reference_shingle_sets(rows, width), list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label and doc_id is not None
        ]
        for label in labels
    ]
    return Counter(
        (row[0], len(shingles), min(members, default=None))
        for row, shingles, members in zip(rows, shingle_sets, member_ids)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        start = rng.randrange(len(edited) + 1)
        edited[start : start + rng.randint(0, 3)] = random_words(rng, rng.randint(0, 2))
    return edited


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(4, 0.85, 4), (5, 0.8, 1), (1, 0.5, 7)]
)
def test_near_duplicate_clusters_match_reference(
    spark, many_tasks, width, threshold, fragments
):
    rng = random.Random(width)
    footer = random_words(rng, 30)
    texts = [
        random_words(rng, rng.randint(1, 120)) + footer * (i % 2) for i in range(40)
    ]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    components_df = jaccard_components(table(spark, rows), width, threshold, fragments)
    assert collect_multiset(components_df) == reference_classes(rows, width, threshold)


def test_heavily_overlapping_sets_match_reference(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 9))))
        for doc_id in range(300)
    ]
    assert collect_multiset(
        jaccard_components(table(spark, rows), 1, 0.75)
    ) == reference_classes(rows, 1, 0.75)

    sets, (edges_df, membership_df) = reference_shingle_sets(rows, 1), jaccard_links(
        table(spark, rows), 1, 0.75
    )
    assert collect_multiset(membership_df) == Counter(enumerate(map(sets.index, sets)))
    pairs = combinations(sorted(set(map(sets.index, sets))), 2)
    scored_pairs = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in pairs
    ]
    assert collect_multiset(edges_df) == Counter(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )


def test_handles_ties_edge_case_rows_and_conflicting_columns(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(23)]
    long_text = random_text(rng, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, "A\tB"),
        (7, "a b c"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
    ]
    rows += [
        (13, "twice"),
        (13, "twice"),
        (13, "a b c"),
        (None, "a b"),
        (None, "alone"),
        (0, "a b"),
    ]
    rows += [
        (14, long_text),
        (15, f"start {long_text}"),
        (16, f"{long_text} {random_text(rng, 40_000)}"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    assert collect_multiset(jaccard_components(docs_df, 4, 0.85)) == reference_classes(
        rows, 4, 0.85
    )
    deduplicated_df = drop_near_duplicates(docs_df, 4, 0.85)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        zip([0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 14, 16, None])
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_similar_pairs = jaccard_join.similar_pairs

    def similar_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "similar_pairs", similar_pairs_spy)
    rng = random.Random(8)
    base_words = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, doc_id % 3)))
        for doc_id in range(2000)
    ]
    assert collect_multiset(jaccard_components(table(spark, rows)), "component_id") == {
        (0,): 2000
    }
    assert sum(pair_counts) < 5 * len(rows)


def test_unrelated_documents_are_pruned_before_join(spark):
    rng = random.Random(9)
    rows = [(doc_id, random_text(rng, 200)) for doc_id in range(50)]
    keyed_df = table(spark, [*rows, (50, rows[0][1])]).select(
        *frames.row_key_columns(), "text"
    )
    assert {
        row.key_id for row in find_singletons(keyed_df, 5, Fraction(4, 5)).collect()
    } == set(range(1, 50))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark, many_tasks):
    path = random.Random(10).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((leaf, 1500) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    roots = dict(
        connected_components(
            table(spark, edges, "one long, other long", parts=8)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 2000), 1000
    )
