"""Tests for PII detection: regex rules, the LSTM-CRF against brute force, and its extra recall on unseen texts.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import random
import re
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from nightrate.llm import pii, queries
from nightrate.llm.lstm_crf import PADDING, Network
from nightrate.llm.pii import (
    LABELS_SCHEMA,
    PiiTagger,
    label_by_patterns,
    resolve_overlapping_spans,
)
from nightrate.llm.pii_patterns import (
    PLAUSIBILITY_CHECKS,
    RULES,
    SIGNS,
    Span,
    pattern_spans,
)
from tests.llm.texts import EDGE_CASE_ROWS, random_text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a.b+c@mail.example.org. x@host", [("email", 2, 24)]),
        (
            "10.0.0.255 1.2.3.256 999.1.2.3.4 0001.2.3.4",
            [("ip", 0, 10), ("ip", 33, 43)],
        ),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 0000",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0100. +1 2345, +1234567890123456", [("phone", 0, 17)]),
        (
            "+10.20.30.40@example.org",
            [("email", 0, 24), ("ip", 1, 12), ("phone", 0, 12)],
        ),
        pytest.param(
            "a" * 300_000 + " " + "9" * 300_000 + ".1.1.1", [], id="long runs"
        ),
    ],
)
def test_patterns(text, expected):
    assert pattern_spans(text) == expected


@given(
    st.lists(
        st.sampled_from(["a", "@", ".", "1", "25", "+", " ", "-", "é", "b.c"]),
        max_size=40,
    ).map("".join)
)
def test_pattern_spans_match_naive_regex_scan(text):
    naive_matches = (
        (kind, match)
        for kind, rule in RULES.items()
        for match in re.finditer(rule.pattern, text)
    )
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, match in naive_matches
        if RULES[kind].accepts(match[0])
    ]


def test_prefilter_skips_rules_that_cannot_match(monkeypatch):
    texts = [
        "room 12",
        "é a@example.org",
        "+10.20.30.40@example.org",
        *(text or "" for _, text in EDGE_CASE_ROWS),
    ]
    expected = list(map(pattern_spans, texts))
    original_finditer = re.finditer
    calls = []

    def spy_finditer(pattern, text):
        calls.append((pattern, text))
        return original_finditer(pattern, text)

    monkeypatch.setattr(re, "finditer", spy_finditer)
    assert pii._find_pattern_spans(pa.array(texts)) == expected
    assert [text for _, text in calls] == [texts[0], texts[1], *[texts[2]] * len(RULES)]
    assert calls[0][0] == f"({RULES['card'].pattern})"
    assert pii._find_pattern_spans(pa.array(["", "x"])) == [[], []]


@given(
    st.lists(
        st.sampled_from(
            ["a", "@", "[aT)", "0", "25", "4242", ".", "\n", "é", "٣", "b.c"]
        )
    ).map("".join)
)
@example("é{AT}b.c")
@example("1\n2é3😀4")
@example("4222222222222")
@example("1234\n5678")
def test_prefilter_matches_every_plausible_value(value):
    for kind, prefilter in SIGNS.items():
        assert pc.match_substring_regex(
            value, prefilter
        ).as_py() or not PLAUSIBILITY_CHECKS[kind](value)


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    return Network(
        *(
            param + rng.normal(0, 0.2, param.shape)
            for param in Network.initial(2, rng).parts()
        )
    )


def path_scores(network, symbols):
    emissions = network.emissions(np.array(symbols)[:, None])[:, :, 0]
    transitions = network.transition_scores()
    paths = product(range(5), repeat=len(symbols))
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise(path))
        for path in paths
    }


def test_gradients_match_finite_differences_of_brute_force_loss(network):
    symbols = [97, 64, 49, 32]
    tags = (0, 3, 4, 0)
    rng = np.random.default_rng(1)

    def loss(params):
        scores = path_scores(Network(*params), symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    for i, gradient in enumerate(
        network.gradients(np.array(symbols)[:, None], np.array(tags)[:, None]).parts()
    ):
        perturbed = network.parts()
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed[i] = perturbed[i] + delta
        assert loss(perturbed) - loss(network.parts()) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_decode_finds_best_path_regardless_of_padding(network):
    symbols = np.random.default_rng(2).integers(128, size=(5, 20))
    lengths = np.arange(20) % 4 + 1
    emissions = network.emissions(
        np.where(np.arange(5)[:, None] < lengths, symbols, PADDING)
    )
    tags, gains = network.decode(emissions, lengths)
    for window, (length, upper_bound) in enumerate(
        zip(lengths, network.best_gains(emissions))
    ):
        scores = path_scores(network, symbols[:length, window])
        assert tuple(tags[:length, window]) == max(scores, key=scores.get)
        for match in re.finditer("12*|34*|2+|4+", "".join(map(str, tags[:, window]))):
            assert gains[slice(*match.span()), window].sum() <= upper_bound + 1e-9


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 4), st.integers(1, 9)), max_size=7
    )
)
def test_overlap_resolution_selects_disjoint_spans_with_max_total_gain(candidates):
    gains = {
        Span("ip", start, start + length): gain for start, length, gain in candidates
    }
    subsets = (
        list(subset)
        for size in range(len(gains) + 1)
        for subset in combinations(sorted(gains), size)
    )
    disjoint = [
        subset
        for subset in subsets
        if all(left.end <= right.start for left, right in pairwise(subset))
    ]
    selected = resolve_overlapping_spans(list(gains.items()) * 2)
    assert selected in disjoint
    assert sum(map(gains.get, selected)) == max(
        sum(map(gains.get, subset)) for subset in disjoint
    )


@pytest.fixture(scope="module")
def tagger(small):
    return PiiTagger.fit(label_by_patterns(small.read("documents")))


@pytest.mark.parametrize(
    ("kinds", "lengths"),
    [(["email", "ip"], [65]), (["badge", "ip"], [512, 512, 65, 9, 1])],
)
def test_network_runs_only_on_candidate_windows(network, monkeypatch, kinds, lengths):
    original_emissions = Network.emissions
    window_lengths = []

    def spy_emissions(self, symbols):
        window_lengths.extend((symbols != PADDING).sum(axis=0))
        return original_emissions(self, symbols)

    monkeypatch.setattr(Network, "emissions", spy_emissions)
    PiiTagger(kinds, network)._find(
        pa.array(["", "a", "é" * 512, "é" * 512 + "@", "1, 2 or 3"])
    )
    assert window_lengths == lengths


def test_window_prefilter_does_not_change_spans(tagger, corpus, monkeypatch):
    values = [
        "(202) 555-0143",
        "lena.07(AT)example.com",
        "1[.]2[.]3[.]4",
        "4111/1111/1111/1111",
        "1[.]2[.]3",
        "😀",
    ]
    texts = [
        f"{random_text(1, 300)[:offset]} {value} {random_text(2, 200)}"
        for value, offset in product(values, range(420, 520, 3))
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *EDGE_CASE_ROWS]
    actual = corpus(rows).select("text", tagger.spans("text").alias("spans")).collect()
    monkeypatch.setattr(pii, "SIGNS", {})
    assert len(actual) == len(rows)
    assert [row.spans for row in actual] == tagger._find(
        pa.array([row.text or "" for row in actual])
    )
    assert any(not span.by_pattern for row in actual for span in row.spans)


def test_network_detects_formats_missed_by_patterns_across_window_boundaries(
    tagger, corpus
):
    placeholders = {
        "(202) 555-0143": "<PHONE>",
        "lena.07 [at] mail2.example.com": "<EMAIL>",
        "10[.]20[.]130[.]40": "<IP>",
    }
    prefix = random_text(1, 300)
    suffix = f" {random_text(2, 40)} 4111111111111112 version 2.0, a@example.org"
    expected = {
        f"{prefix[:offset]} {value}{suffix}": f"{prefix[:offset]} {placeholder}{suffix}".replace(
            "a@example.org", "<EMAIL>"
        )
        for (value, placeholder), offset in product(
            placeholders.items(), range(400, 1000, 7)
        )
    }
    rows = [*enumerate(expected), *EDGE_CASE_ROWS]
    actual = corpus(rows).select("text", tagger.redacted("text")).collect()
    assert len(actual) == len(rows)
    assert all(text == redacted for text, redacted in actual if text not in expected)
    assert (
        np.mean(
            [
                redacted == expected[text]
                for text, redacted in actual
                if text in expected
            ]
        )
        > 0.9
    )


def test_tagger_learns_custom_entity_types(table, corpus):
    def make_badge_example(seed):
        prefix, badge = (
            random_text(seed, 20),
            f"#{random.Random(seed).randrange(1000, 9999)}/X",
        )
        return f"{prefix} {badge} {random_text(-seed, 20)}", [
            ("badge", len(prefix) + 1, len(prefix) + 8)
        ]

    training_df = table(
        f"text string, spans {LABELS_SCHEMA}",
        [*map(make_badge_example, range(60)), (None, None), ("", [])],
    )
    text, ((_, start, end),) = make_badge_example(100)
    actual = (
        PiiTagger.fit(training_df, steps=150)
        .find(corpus([(1, f"{text} 1.2.3.4")]))
        .first()
        .spans
    )
    assert actual == [
        ("ip", len(text) + 1, len(text) + 8, True),
        ("badge", start, end, False),
    ]


def test_empty_training_set_falls_back_to_patterns(corpus):
    tagger = PiiTagger.fit(label_by_patterns(corpus([])))
    assert (
        corpus([(1, "é +10.20.30.40@example.org!")])
        .select(tagger.redacted("text"))
        .first()[0]
        == "é <EMAIL>!"
    )
    assert [row.spans for row in tagger.find(corpus(EDGE_CASE_ROWS)).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert tagger.find(corpus([])).collect() == []


def test_query_reports_all_pattern_spans(spark, tiny):
    for row in (
        queries.personal_data(spark, tiny.root)
        .join(tiny.read("documents"), "doc_id", "right")
        .collect()
    ):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in RULES
        )
        assert set(spans) <= set(row.spans.split(","))
