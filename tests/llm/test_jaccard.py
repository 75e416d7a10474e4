"""Tests for the grouped prefix join (against an all-pairs reference) and connected components."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from nightrate.llm import queries, queries_sql
from nightrate.llm.components import connected_components
from nightrate.llm.jaccard import TILE_SHINGLES, cluster_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    deduplicate_by_id,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_sql


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_clusters(texts, width, threshold):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    overlaps = {
        (left, right): len(shingle_sets[left] & shingle_sets[right])
        for left, right in combinations(shingle_sets, 2)
    }
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if overlap
        and Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        >= Fraction(str(threshold))
    ]
    labels = find_connected_components(shingle_sets, edges)
    return sorted(
        (key, len(shingles), labels[key], sum(key in edge for edge in edges))
        for key, shingles in shingle_sets.items()
    )


def make_near_duplicates(width):
    """Build rows with a chain of overlapping texts, edited and exact copies, threshold boundary pairs and very short texts."""
    rng = random.Random(2)
    source_words = words_of(random_text(1, 400))
    texts = [" ".join(source_words[start : start + 100]) for start in range(0, 300, 7)]
    for _ in range(80):
        words = words_of(random_text(2, 90))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(0, 90, 6)] = rng.choice(["red", "green"])
        texts.append(" ".join(words))
    texts += [random_text(3, 30)] * 90
    for n_shared in (15, 16, 17, 18):
        texts += [
            random_text(n_shared, 20 + width - 1),
            random_text(n_shared, n_shared + width - 1),
        ]
    texts += ["A b", "a  B\n", "a b a", "É", "é", "", "ha " * 9, "ha " * 30]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(4, 0.85, TILE_SHINGLES), (5, 0.8, 1000)]
)
def test_clusters_and_edge_counts_match_brute_force(
    corpus, width, threshold, tile_shingles
):
    rows = make_near_duplicates(width)
    clusters_df = cluster_near_duplicates(corpus(rows), width, threshold, tile_shingles)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        deduplicate_by_id(rows), width, threshold
    )


def test_empty_input_returns_no_rows(corpus):
    assert cluster_near_duplicates(corpus([])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(table):
    path = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 160)),
        (7, 7),
        (500, 500),
    ]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table("one long, other long", edges * 2))
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_query_matches_reference_sql_with_distributed_plans(
    spark, tiny, distributed_plans
):
    expected = run_duckdb_sql(tiny.root, queries_sql.NEAR_DUPLICATE_CLASSES)
    assert_same_rows(queries.near_duplicate_classes(spark, tiny.root), expected)
