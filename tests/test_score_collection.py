"""Tests for response parsing and score cache population. All responses, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from nightrate.listings import mobility
from nightrate.sources.score_cache import ScoreCache
from nightrate.streaming.feeds import FEED_SCHEMAS
from tests.support import collect_sorted_rows

RESPONSE_SCHEMA = FEED_SCHEMAS["score_responses"]


def make_response(response_id, cell, minute, body="{}", status_code=200):
    return response_id, cell, 0, datetime(2025, 10, 1, 0, minute), status_code, body


@pytest.fixture
def listings(table):
    """Return listings in grid cells 0 to 6, plus one with a null latitude."""
    return table(
        "latitude double, longitude double",
        [(cell / 1000, 0.0) for cell in [*range(7), 3, 3]] + [(None, 0.0)],
    )


@pytest.fixture
def responses(table):
    """Return responses where cells 5 to 1 succeed in that order, 6 always fails, 0 is cached and 9 has no listings."""
    successes = [
        make_response(cell, cell, 10 - cell, f'{{"walkscore": {cell}}}')
        for cell in (0, 1, 2, 3, 4, 5, 9)
    ]
    failures = [
        make_response(20, 6, 0, "slow down", 429),
        make_response(21, 5, 0, '{"walks'),
    ]
    return table(
        RESPONSE_SCHEMA,
        [
            *successes,
            *successes,
            *failures,
            *failures,
            make_response(-1, 5, 30, '{"walkscore": 99}'),
        ],
    )


@pytest.fixture
def cache(spark, table, out):
    seed_df = table(
        "snapped_lat double, snapped_lon double, walkscore bigint, status bigint",
        [(1e-12, 0.0, 50, 2)],
    )
    return ScoreCache(spark, out.path("score_cache")).seed(seed_df).seed(seed_df)


def read_cached_scores(cache):
    return collect_sorted_rows(cache.read(), "cell_lat", "walkscore", "run_no")


def test_responses_are_classified_and_flattened(table):
    null_fields = (None, None, None, None)
    cases = [
        (
            200,
            '{"status": 1, "walkscore": 70, "transit": {"score": 5.5}, "bike": {"score": 7}}',
            ("answer", 70, 5.5, 7, 1),
        ),
        (
            200,
            '{"walkscore": "70", "transit": 5, "bike": {"score": true}, "status": 2}',
            ("answer", None, None, None, 2),
        ),
        (
            200,
            ' {"Walkscore": 1, "other": {"walkscore": 2}}\n',
            ("answer", *null_fields),
        ),
        (429, '{"status": 41}', ("rate_limited", *null_fields)),
        (None, '{"status": 1}', ("error", *null_fields)),
        *(
            (200, body, ("error", *null_fields))
            for body in (
                None,
                "",
                "[]",
                "[{}]",
                "null",
                "{} x",
                "{}}",
                '{"a": 1',
                "{'a': 1}",
            )
        ),
    ]
    df = table(
        RESPONSE_SCHEMA,
        [
            make_response(i, 0, 0, body, status_code)
            for i, (status_code, body, _) in enumerate(cases)
        ],
    )
    parsed = collect_sorted_rows(
        mobility.parse_responses(df), "response_id", "outcome", *mobility.RESPONSE_TYPES
    )
    assert [row[1:] for row in parsed] == [expected for *_, expected in cases]
