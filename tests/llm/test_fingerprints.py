"""Tests for quartile digests: parity with a byte-by-byte reference and near-duplicate similarity scoring."""

import math
import zlib
from itertools import combinations, product

import numpy as np

from nightrate.functions.arrays import mix64
from nightrate.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from tests.llm.texts import EDGE_CASE_ROWS, random_text


def reference_digest(text):
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data
    multipliers = [int(value) % 2**32 | 1 for value in mix64(np.arange(1, 7))]
    for (second_lag, third_lag), multiplier in zip(
        combinations(range(1, 5), 2), multipliers
    ):
        for i in range(4, len(padded)):
            hashed = (
                (padded[i] | padded[i - second_lag] << 8 | padded[i - third_lag] << 16)
                * multiplier
                % 2**32
            )
            counts[(hashed ^ hashed >> 15) * multiplier % 2**32 >> 25] += 1
    quartiles = sorted(counts)[31:96:32]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return (
        bytes(
            [zlib.crc32(data) % 256, int(math.log(1 + len(data), 1.5)), *ratios]
        ).hex()
        + f"{int(body, 4):064x}"
    )


def test_fingerprint_matches_reference_digest(corpus):
    actual = corpus(EDGE_CASE_ROWS).select("text", fingerprint("text")).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(digest == reference_digest(text) for text, digest in actual)
    assert corpus([]).select(fingerprint("text")).collect() == []


def test_similarity_decreases_as_more_text_is_replaced(table):
    original = random_text(1, 600)
    pairs = [
        (original, f"{random_text(1, 600 - n)} {random_text(2, n)}".strip())
        for n in (0, 20, 200, 600)
    ] + [(original, "")]
    scores_df = table("one string, other string", pairs).select(
        digest_similarity(fingerprint("one"), fingerprint("other"))
    )
    scores = [score for (score,) in scores_df.collect()]
    assert scores == sorted(set(scores), reverse=True)
    assert (scores[0], scores[-1]) == (1, 0)
    assert scores[1] > 0.9


def test_distance_is_symmetric_bounded_and_propagates_nulls(table):
    zeros = "00" * 36
    distances = {
        "07" + zeros[2:]: 1,
        "0003" + zeros[4:]: 24,
        "000001" + zeros[6:]: 1,
        zeros[2:] + "1b": 9,
    }
    distances |= {"ff" * 36: MAX_DISTANCE, None: None}
    digests_df = table(
        "one string, other string", [(zeros, digest) for digest in distances]
    )
    actual = digests_df.select(
        digest_distance("one", "other"), digest_distance("other", "one")
    ).collect()
    assert actual == [(expected, expected) for expected in distances.values()]


def test_distance_for_every_pair_of_quartile_levels(table):
    level_pairs = list(product(range(4), repeat=2))
    digests_df = table(
        "one string, other string",
        [[f"{level << 62 | level:072x}" for level in pair] for pair in level_pairs],
    )
    actual = [
        distance
        for (distance,) in digests_df.select(digest_distance("one", "other")).collect()
    ]
    assert actual == [
        2 * (0, 1, 2, 6)[abs(left - right)] for left, right in level_pairs
    ]
