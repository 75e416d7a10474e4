"""Tests for substring deduplication against a brute-force reference that counts every window."""

import random
from collections import Counter

import pytest

from nightrate.llm import queries, queries_sql
from nightrate.llm.substrings import remove_duplicate_substrings
from tests.llm.texts import EDGE_CASE_ROWS, deduplicate_by_id, random_text, words_of
from tests.support import assert_same_rows, run_duckdb_sql


def brute_force_substring_dedup(texts, window):
    words_by_id = {doc_id: words_of(text) for doc_id, text in texts.items()}
    ngrams_by_id = {
        key: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for key, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    for doc_id, words in words_by_id.items():
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams_by_id[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduplicated_text, len(words), len(removed), list(
            zip(boundaries[::2], boundaries[1::2])
        )


@pytest.mark.parametrize("window", [10, 35])
def test_deduplication_matches_brute_force_at_every_alignment(corpus, window):
    rng, texts = random.Random(1), []
    for seed in range(120):
        passage = random_text(seed, window + seed % 3 - 1)
        texts += [
            f"{random_text(rng.random(), rng.randrange(window))} {passage}\n{suffix}"
            for suffix in ("one", "two")
        ]
    texts += [
        "again " * window,
        "more " * (window + 1),
        f"{random_text(500, 40)} and {random_text(500, 40)}",
    ]
    texts += [
        random_text(501, 50),
        random_text(501, 50).upper(),
        *[random_text(502, 70)] * 100,
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(10)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert sorted(
        remove_duplicate_substrings(corpus(rows), window).collect()
    ) == sorted(brute_force_substring_dedup(deduplicate_by_id(rows), window))


def test_empty_input_returns_no_rows(corpus):
    assert remove_duplicate_substrings(corpus([])).collect() == []


def test_query_matches_reference_sql(spark, tiny):
    assert_same_rows(
        queries.repeated_passages(spark, tiny.root),
        run_duckdb_sql(tiny.root, queries_sql.REPEATED_PASSAGES),
    )
