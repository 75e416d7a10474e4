"""Tests for prediction by partial matching (PPM) and word unigram models against dict-based references."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from nightrate.llm import queries
from nightrate.llm.ppm import PpmModel, adaptive_log10_probability
from nightrate.llm.unigrams import UnigramModel
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    deduplicate_by_id,
    random_text,
    words_of,
)

TRAINING_ROWS = [
    (1, random_text(1, 400)),
    (2, "Abracadabra ABRA"),
    (2, "Abracadabra ABRA"),
    (3, None),
    (None, "unseen"),
]


def padded_ngrams(text, order=4):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [padded[i - order : i + 1] for i in range(order, len(padded))]


def learn(trie, ngram):
    for start in range(len(ngram)):
        trie[ngram[start:-1]][ngram[-1]] += 1


def log10_probability(trie, ngram):
    probability, excluded = 1.0, set()
    for counts in (trie[ngram[start:-1]] for start in range(len(ngram))):
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if ngram[-1] in counts:
            return math.log10(probability * counts[ngram[-1]] / total)
        probability *= len(counts) / total if counts else 1
        excluded |= set(counts)
    return math.log10(probability / (256 - len(excluded)))


def reference_unigram_scores(training_texts, texts_by_id):
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_of(ascii_lower(text)), None]
    )
    for doc_id, text in sorted(texts_by_id.items()):
        token_counts = [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        score = sum(math.log10(count + 1) for count in token_counts) - len(
            token_counts
        ) * math.log10(counts.total() + len(counts) + 1)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score
        )


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 300), (2, 0)])
def test_pretrained_ppm_scores_match_reference_trie(
    corpus, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr("nightrate.llm.ppm.LEAVES_PER_TASK", 50)
    trie = defaultdict(Counter)
    rows = [*TRAINING_ROWS, (4, "abracadabrx cab"), *EDGE_CASE_ROWS]
    for ngram in (
        ngram
        for text in deduplicate_by_id(TRAINING_ROWS).values()
        for ngram in padded_ngrams(text, order)
    ):
        learn(trie, ngram)
    expected = {
        doc_id: sum(
            count * log10_probability(trie, ngram)
            for ngram, count in Counter(padded_ngrams(text, order)).items()
        )
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    scores = (
        PpmModel.fit(corpus(TRAINING_ROWS), order)
        .score(corpus(rows), broadcast_keys)
        .collect()
    )
    assert {row.doc_id: row.log10_probability for row in scores} == pytest.approx(
        expected
    )
    assert sorted(row[:2] for row in scores) == sorted(
        (key, len(padded_ngrams(text))) for key, text in deduplicate_by_id(rows).items()
    )


def test_adaptive_ppm_updates_counts_after_each_symbol(corpus):
    texts = [None, "", "Abracadabra", "é" * 50, random_text(1, 100)]
    for text, score in (
        corpus(enumerate(texts))
        .select("text", adaptive_log10_probability("text"))
        .collect()
    ):
        trie, expected = defaultdict(Counter), 0.0
        for ngram in padded_ngrams(text):
            expected += log10_probability(trie, ngram)
            learn(trie, ngram)
        assert score == pytest.approx(expected)


def test_unigram_scores_match_reference(corpus):
    rows = [*TRAINING_ROWS, *EDGE_CASE_ROWS]
    scores_df = UnigramModel.fit(corpus(TRAINING_ROWS)).score(
        corpus(rows), broadcast_keys=20
    )
    assert sorted(map(tuple, scores_df.collect())) == list(
        reference_unigram_scores(
            deduplicate_by_id(TRAINING_ROWS).values(), deduplicate_by_id(rows)
        )
    )


def test_models_handle_empty_training_and_scoring_input(corpus):
    empty_df = corpus([])
    single_doc_df = corpus([(1, "ab")])
    model = PpmModel.fit(empty_df)
    assert model.score(single_doc_df).first().bits_per_symbol == pytest.approx(8)
    assert model.score(empty_df).collect() == []
    assert UnigramModel.fit(empty_df).score(single_doc_df).collect() == [(1, 2, 0, 0.0)]


def test_query_trains_on_six_of_seven_folds_and_scores_all_documents(spark, tiny):
    texts = {row.doc_id: row.text for row in tiny.read("documents").collect()}
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scores = sorted(queries.language_model_scores(spark, tiny.root).collect())
    expected = list(reference_unigram_scores(training_texts.values(), texts))
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores
    ] == expected
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    held_out_bits = [
        row.bits_per_symbol for row in scores if row.doc_id not in training_texts
    ]
    assert sum(held_out_bits) / len(held_out_bits) < 3.5
