"""Tests for the block-max index (against dense dot products) and toxicity scoring on held-out documents."""

import pickle
import random

import numpy as np
import pytest

from nightrate.llm import queries
from nightrate.llm.arrays import lengths_to_offsets
from nightrate.llm.block_max import BlockMaxIndex
from nightrate.llm.sparse import SparseRows
from nightrate.llm.toxicity import ToxicityModel
from tests.llm.texts import EDGE_CASE_ROWS, random_text

# Synthetic placeholders for abusive words.
INSULTS = ("grumbler", "snarkface", "blorp")


def sparse(matrix):
    return SparseRows(
        matrix.nonzero()[1],
        matrix[matrix != 0],
        lengths_to_offsets((matrix != 0).sum(axis=1)),
    )


def abusive(seed, ending=""):
    return " ".join(
        [
            random_text(seed, 100),
            *(insult + ending for insult in random.Random(seed).choices(INSULTS, k=4)),
        ]
    )


@pytest.mark.parametrize(("n_rows", "k"), [(0, 3), (5, 9), (700, 9)])
def test_search_returns_exact_top_k_with_stable_tie_breaking(n_rows, k):
    rng = np.random.default_rng(1)
    rows, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.1) / 4
        for n in (n_rows, 3000)
    )
    indices, scores = BlockMaxIndex.build(sparse(rows), 40).search(
        sparse(query_vectors), k
    )
    dot_products = np.pad(query_vectors @ rows.T, [(0, 0), (0, k)])
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(
        scores, np.take_along_axis(dot_products, top_k, axis=1)
    )
    np.testing.assert_array_equal(indices, np.where(scores > 0, top_k, -1))


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    calls = []
    original_score_blocks = BlockMaxIndex._score_blocks
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_blocks",
        lambda *args: calls.append(args) or original_score_blocks(*args),
    )
    index = BlockMaxIndex.build(sparse(np.linspace(0.1, 1, 6400)[:, None]), 1)
    assert index.search(sparse(np.ones((1, 1))), 2)[0].tolist() == [[6399, 6398]]
    assert len(calls) == 1


def test_index_size_is_linear_in_number_of_postings():
    n = 20_000
    index = BlockMaxIndex.build(
        SparseRows(np.arange(n), np.ones(n), np.arange(n + 1)), n
    )
    assert len(pickle.dumps(index)) < 100 * n


def test_scores_reflect_density_of_learned_terms(corpus, table):
    training_rows = [
        *(
            (seed, abusive(seed) if seed < 40 else random_text(seed, 100))
            for seed in range(240)
        ),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((seed, int(seed < 40)) for seed in range(240)),
        (0, 1),
        (9001, None),
        (-5, 0),
        (None, 1),
        (777, 1),
    ]
    model = ToxicityModel.fit(
        corpus(training_rows), table("doc_id long, toxic int", labels)
    )
    toxic = [
        (1, abusive(900)),
        (2, abusive(901, ending="s").upper()),
        (3, abusive(900)),
    ]
    clean = [(4, f"{random_text(902, 20_000)} blorp"), *EDGE_CASE_ROWS]
    predictions = model.score(corpus(toxic + clean)).collect()
    assert len(predictions) == len(toxic + clean)
    assert all(
        row.score > 0.8 if row.doc_id in (1, 2, 3) else 0 < row.score < 0.1
        for row in predictions
    )
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert predictions_by_id[1][1:] == predictions_by_id[3][1:]
    assert all(
        example.example_id < 40 and 0.9 < example.similarity < 1.0001
        for example in predictions_by_id[1].evidence[:2]
    )
    assert predictions_by_id[-5].evidence == predictions_by_id[9001].evidence == []


def fit_toxicity_model(corpus, table, toxic_texts):
    texts = [*toxic_texts, *(random_text(seed, 300) for seed in range(1000, 1600))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return ToxicityModel.fit(
        corpus(enumerate(texts)), table("doc_id long, toxic int", labels)
    )


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_abuse(corpus, table):
    # The insult is a synthetic placeholder.
    near_duplicates = [
        f"{random_text(500, 3000)} {'fribble ' * 100} {i}" for i in range(200)
    ]
    model = fit_toxicity_model(
        corpus, table, [*map(abusive, range(40)), *near_duplicates]
    )
    held_out = [
        (seed, abusive(seed) if seed < 750 else random_text(seed, 100))
        for seed in range(700, 800)
    ]
    predictions = model.score(
        corpus([*held_out, (800, random_text(500, 1000))])
    ).collect()
    assert sorted(
        row.doc_id for row in predictions if row.score >= queries.TOXICITY_THRESHOLD
    ) == list(range(700, 750))


def test_model_retains_all_predictive_terms_in_large_vocabulary(corpus, table):
    # 2,500 synthetic insults, each appearing in eight unrelated texts.
    insults = [f"{i:03x}q" for i in range(2500)]
    permutations = [
        random.Random(seed).sample(insults, len(insults)) for seed in range(8)
    ]
    model = fit_toxicity_model(
        corpus,
        table,
        [" ".join(terms[start::25]) for terms in permutations for start in range(25)],
    )
    predictions = model.score(corpus(enumerate(insults))).collect()
    assert sum(row.score >= queries.TOXICITY_THRESHOLD for row in predictions) == len(
        insults
    )


def test_empty_training_set_predicts_zero_toxicity(corpus, table):
    model = ToxicityModel.fit(corpus([]), table("doc_id long, toxic int", []))
    assert model.score(corpus([(1, abusive(1))])).collect() == [(1, 0.0, [])]
    assert model.score(corpus([])).collect() == []


def test_held_out_predictions_have_high_accuracy_and_low_brier_score(spark, small):
    held_out_df = queries.toxicity_scores(spark, small.root).where("held_out")
    predictions = held_out_df.join(small.read("labels"), "doc_id").toPandas()
    assert (predictions.predicted == predictions.toxic).mean() > 0.95
    assert (
        (predictions.score - predictions.toxic) ** 2
    ).mean() < predictions.toxic.var() / 2
