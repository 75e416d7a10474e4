"""Locality-sensitive text digests based on quartiles of hashed byte-triplet counts (Oliver, Cheng and Chen, 2013).

A five-byte window slides over the text. Its last byte forms a triplet with each pair of the other four, and the
triplets are hashed into 128 buckets and counted. A digest is 36 bytes, encoded as lowercase hex:

    checksum | log-scaled length | Q1 / Q3 ratio | Q2 / Q3 ratio | two bits per bucket

The two bits encode the quartile of the bucket's count. All public functions return column expressions, so they run
row by row on any DataFrame without a shuffle.
"""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    conv,
    lower,
    shiftright,
    substring,
    when,
)

from nightrate.functions.arrays import mix64, matrix_to_binary
from nightrate.functions.parsing import clip
from nightrate.llm.arrays import Ragged, concat_ranges
from nightrate.llm.corpus import map_texts

LOOK_BACK = 4
BUCKET_BITS = 7
N_BUCKETS = 1 << BUCKET_BITS
HEADER_BYTES = 4
DIGEST_BYTES = HEADER_BYTES + N_BUCKETS // 4
PAIR_SHIFTS = np.uint8([6, 4, 2, 0])
LOW_BITS_MASK = 0x5555_5555
LENGTH_STEP = 1.5
RATIO_STEPS = 16
# Distance penalty for each unit of difference in a header field beyond the first.
HEADER_STEP_COST = 12
# Distances are capped here, where the digests no longer indicate any similarity.
MAX_DISTANCE = 300
CACHE_CHUNK_BYTES = 1 << 17


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of a full text of any length. Equal texts have equal digests; null is treated as empty."""
    return lower(F.hex(map_texts(_compute_digests, "binary", text, CACHE_CHUNK_BYTES)))


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to MAX_DISTANCE, or null if either is null."""

    def parse_fields(offset: int, n_bytes: int) -> list[Column]:
        hex_fields = (
            substring(digest, 2 * offset + 1, 2 * n_bytes) for digest in (left, right)
        )
        return [conv(field, 16, 10).cast("long") for field in hex_fields]

    checksum_diff, *header_diffs = (
        F.abs(a - b)
        for a, b in (parse_fields(offset, 1) for offset in range(HEADER_BYTES))
    )
    header_costs = (
        when(diff > 1, (diff - 1) * HEADER_STEP_COST).otherwise(diff)
        for diff in header_diffs
    )
    body_costs = (
        _quartile_distance(*parse_fields(offset, 4))
        for offset in range(HEADER_BYTES, DIGEST_BYTES, 4)
    )
    return clip(
        (checksum_diff > 0).cast("long") + sum(header_costs) + sum(body_costs),
        high=MAX_DISTANCE,
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _quartile_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 bit-packed buckets. Quartile differences of 1, 2 and 3 cost 1, 2 and 6."""
    diff_bits = left.bitwiseXOR(right)
    is_outer = bitwise_not(left.bitwiseXOR(shiftright(left, 1)))
    low = diff_bits.bitwiseAND(LOW_BITS_MASK)
    high = shiftright(diff_bits, 1).bitwiseAND(LOW_BITS_MASK)
    two_apart = high.bitwiseAND(bitwise_not(low))
    three_apart = high.bitwiseAND(low).bitwiseAND(is_outer)
    return bit_count(low) + 2 * bit_count(two_apart) + 5 * bit_count(three_apart)


def _bucket_counts(texts: Ragged) -> np.ndarray:
    """Count each text's triplets per bucket. Texts are left-padded with zeros so even a single byte has triplets."""
    lengths = texts.lengths()
    padded = np.zeros(len(texts.values) + LOOK_BACK * len(texts), np.uint32)
    byte_positions = concat_ranges(
        texts.offsets[:-1] + LOOK_BACK * np.arange(1, len(texts) + 1), lengths
    )
    padded[byte_positions] = texts.values
    # Windows that end in the padding are counted in an extra row, which is dropped.
    row_offsets = np.full(len(padded), len(texts) * N_BUCKETS)
    row_offsets[byte_positions] = texts.rows() * N_BUCKETS
    lagged = [
        padded[LOOK_BACK - lag : len(padded) - lag] for lag in range(LOOK_BACK + 1)
    ]
    pairs = list(combinations(lagged[1:], 2))
    multipliers = mix64(np.arange(1, len(pairs) + 1)).astype(np.uint32) | 1
    counts = np.zeros((len(texts) + 1) * N_BUCKETS, np.int64)
    for (second, third), multiplier in zip(pairs, multipliers):
        hashed = (lagged[0] | second << 8 | third << 16) * multiplier
        hashed = (hashed ^ hashed >> 15) * multiplier >> 32 - BUCKET_BITS
        counts += np.bincount(row_offsets[LOOK_BACK:] + hashed, minlength=len(counts))
    return counts.reshape(-1, N_BUCKETS)[:-1]


def _compute_digests(texts: pa.Array) -> pa.Array:
    texts = Ragged.from_bytes(texts)
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 * np.arange(1, 4) - 1]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    checksums = [zlib.crc32(texts[row]) & 0xFF for row in range(len(texts))]
    log_lengths = np.log1p(texts.lengths()) // np.log(LENGTH_STEP)
    ratios = RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = (quartile_codes.reshape(len(texts), -1, 4) << PAIR_SHIFTS).sum(axis=2)
    return matrix_to_binary(
        np.column_stack([checksums, log_lengths, ratios, body]).astype(np.uint8)
    )
