"""Tests for language identification, including the published FTRL update rule and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from nightrate.llm import queries
from nightrate.llm.language import Ftrl, GramFeatures, LanguageModel
from nightrate.llm.sparse import SparseRows
from tests.llm.texts import EDGE_CASE_ROWS, random_text

CYRILLIC = str.maketrans("kalominerustévzpdg", "каломинерустэвзпдг")


def test_ftrl_step_matches_closed_form_and_small_gradients_leave_weights_zero():
    optimizer = Ftrl(rate=0.5, smoothing=1, l1=0.1, l2=2)
    example = SparseRows(np.array([0, 2]), np.array([0.8, 0.1]), np.array([0, 2]))
    weights = optimizer.weights(
        optimizer.learn(np.zeros((2, 3, 2)), example, np.array([1]))
    )
    expected_weight = (0.4 - 0.1) / ((1 + 0.4) / 0.5 + 2)
    np.testing.assert_allclose(
        weights, [[-expected_weight, expected_weight], [0, 0], [0, 0]]
    )


def test_vectors_match_character_ngram_tf_idf(corpus):
    texts = ["Abab é", "", "ba", "日本語 ab"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in padded
    ]
    vectors = GramFeatures.fit(corpus(enumerate(texts)), 1000).vectors(pa.array(texts))
    for row, counts in enumerate(ngram_counts):
        idf = 1 + np.log(
            5
            / (
                1
                + np.array(
                    [
                        sum(ngram in doc_counts for doc_counts in ngram_counts)
                        for ngram in counts
                    ]
                )
            )
        )
        weights = np.sort((1 + np.log(list(counts.values()))) * idf)
        np.testing.assert_allclose(
            np.sort(vectors.take(np.array([row])).weights),
            weights / np.linalg.norm(weights),
        )


def test_identify_uses_full_text_and_returns_undetermined_without_letters(corpus):
    rows = [
        (seed, random_text(seed, 30).translate(CYRILLIC if seed % 2 else {}))
        for seed in range(200)
    ] + EDGE_CASE_ROWS
    lang = when(
        col("doc_id").between(0, 199),
        when(col("doc_id") % 2 == 1, "cyr").otherwise("lat"),
    )
    model = LanguageModel.fit(corpus(rows).withColumn("lang", lang))
    assert 0 < (model.weights == 0).mean() < 1
    eval_rows = [
        (1, f"{random_text(1, 100)} {random_text(2, 20_000).translate(CYRILLIC)}"),
        (2, "12 + 3 = ?"),
        *EDGE_CASE_ROWS,
    ]
    predictions = model.identify(corpus(eval_rows)).collect()
    assert len(predictions) == len(eval_rows)
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        2,
        -5,
        9001,
        9002,
        9007,
    }
    assert {row.doc_id: row.lang_pred for row in predictions}.items() >= {
        1: "cyr",
        2**62: "lat",
        None: "lat",
    }.items()


def test_empty_training_set_predicts_undetermined(corpus):
    model = LanguageModel.fit(corpus([]).withColumn("lang", lit("en")))
    assert model.identify(corpus([(1, "words")])).collect() == [(1, "und", 0)]
    assert model.identify(corpus([])).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, small):
    predictions = (
        queries.languages(spark, small.root)
        .join(small.read("documents"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    accuracy = (predictions.lang_pred == predictions.lang).mean()
    assert accuracy > 0.98
    assert predictions.score.mean() == pytest.approx(accuracy, abs=0.05)
