"""Exact substring deduplication: remove passages that occur more than once in a corpus, using fixed-block anchors.

1. Split each document into non-overlapping blocks of half a window, so that every window contains a complete block.
   Index these blocks, then probe the index with every rolling block of the same length.
2. Extend each hit left and right to all the windows that contain it. Compare these candidate windows by 128-bit
   fingerprint, for all occurrences of a block at once, to avoid pairwise comparisons of common passages.
3. Merge the matching windows into maximal duplicate spans and remove their words.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightrate.functions.arrays import mix64
from nightrate.llm import exchange
from nightrate.llm.arrays import Ragged, find_run_offsets, to_struct_array
from nightrate.llm.corpus import (
    prepare_texts,
    map_chunks,
    estimate_num_partitions,
    stored,
)
from nightrate.llm.words import split_words, hash_windows, find_window_starts

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
# Each document's runs of consecutive word positions, from `firsts[i]` to `lasts[i]` inclusive.
RUNS_SCHEMA = "doc_id long, firsts array<int>, lasts array<int>"
POSITION_DTYPE = np.dtype([("doc_id", "i8"), ("place", "i4")])
# Record roles: a PROBE is looked up in the index, an ANCHOR is also indexed, and SETTLED marks a known duplicate.
PROBE, ANCHOR, SETTLED = range(3)
# A short block key is sufficient within a bucket, because false positives are dropped when full windows are compared.
BLOCK_KEY_BYTES, WINDOW_KEY_BYTES = 4, 16


class Occurrences(NamedTuple):
    """Word spans in a chunk, each with a start position, a row of hashes and a flag for whether it is indexed."""

    starts: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray


def remove_duplicate_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    duplicates within a single document. Returns one row per document with `text` (the remaining words, joined by single
    spaces), `n_words`, `n_removed` and `repeats` (the maximal duplicate spans as word positions, end exclusive).

    A null or empty text has no words, and a text shorter than a window keeps all its words. Rows with a null id are
    dropped. Rows with the same id are treated as one document, not as duplicates of each other. Empty input returns no
    rows.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    texts = prepare_texts(documents)
    n_buckets = estimate_num_partitions(texts, exchange.BUCKET_TEXT_BYTES)
    block = (window + 1) // 2
    hits = _find_duplicate_runs(
        texts, partial(_hash_rolling_blocks, block), BLOCK_KEY_BYTES, n_buckets
    )
    candidates = texts.join(hits.hint("shuffle_hash"), "doc_id")
    duplicates = _find_duplicate_runs(
        candidates,
        partial(_hash_candidate_windows, block, window),
        WINDOW_KEY_BYTES,
        n_buckets,
    )
    return map_chunks(
        texts.join(duplicates.hint("shuffle_hash"), "doc_id", "left"),
        partial(_remove_duplicate_spans, window),
        RESULT_SCHEMA,
    )


def _hash_rolling_blocks(block: int, _: pa.RecordBatch, words: Ragged) -> Occurrences:
    starts = find_window_starts(words, block)
    return Occurrences(
        starts,
        hash_windows(words.values, block)[starts, None],
        words.places()[starts] % block == 0,
    )


def _hash_candidate_windows(
    block: int, window: int, chunk: pa.RecordBatch, words: Ragged
) -> Occurrences:
    starts = find_window_starts(words, window)
    starts = starts[
        _build_run_mask(chunk, words.offsets, before=window - block, after=0)[starts]
    ]
    fingerprint_halves = [
        hash_windows(hashes, window)[starts]
        for hashes in (words.values, mix64(~words.values))
    ]
    return Occurrences(
        starts, np.column_stack(fingerprint_halves), np.ones(len(starts), bool)
    )


def _find_duplicate_runs(
    texts: DataFrame,
    find_occurrences: Callable[[pa.RecordBatch, Ragged], Occurrences],
    key_bytes: int,
    n_buckets: int,
) -> DataFrame:
    """Find occurrences that match an indexed occurrence elsewhere, and return both sides as RUNS_SCHEMA rows.

    Duplicates within a chunk are resolved locally, and only one of them is shuffled to its key's bucket. This limits
    skew: however common a passage is, its bucket receives one record per chunk.
    """
    record_dtype = np.dtype(
        [*POSITION_DTYPE.descr, ("key", f"V{key_bytes}"), ("role", "u1")]
    )

    def partition_occurrences(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"]).hashes()
        starts, hashes, is_indexed = find_occurrences(chunk, words)
        doc_ids = chunk["doc_id"].to_numpy()[words.rows()[starts]]
        positions = words.places()[starts]
        codes = (
            _to_binary_keys(hashes, 8 * hashes.shape[1])
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = find_run_offsets(np.maximum.accumulate(codes))[:-1]
        duplicate_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
        indices = np.concatenate([first_indices, duplicate_indices])
        roles = np.repeat(
            np.uint8([PROBE, SETTLED]), [len(first_indices), len(duplicate_indices)]
        )
        roles[codes[is_indexed]] = ANCHOR
        keys = np.zeros((len(indices), key_bytes), np.uint8)
        keys[: len(first_indices)] = hashes[first_indices].view(np.uint8)[:, :key_bytes]
        partition_keys = np.concatenate(
            [hashes[first_indices, 0].view(np.int64), doc_ids[duplicate_indices]]
        )
        fields = {
            "doc_id": doc_ids[indices],
            "place": positions[indices],
            "key": keys.reshape(-1).view(record_dtype["key"]),
        }
        return exchange.pack(
            record_dtype, partition_keys, n_buckets, role=roles, **fields
        )

    def probe_index(records: np.ndarray) -> pa.RecordBatch:
        keys = _to_binary_keys(records["key"], key_bytes)
        is_known_duplicate = records["role"] == SETTLED
        anchor_indices = (
            pc.index_in(keys, keys.filter(records["role"] == ANCHOR))
            .fill_null(-1)
            .to_numpy()
        )
        match_indices = np.flatnonzero((anchor_indices >= 0) & ~is_known_duplicate)
        match_indices = match_indices[
            np.bincount(anchor_indices[match_indices])[anchor_indices[match_indices]]
            > 1
        ]
        hits = records[
            np.concatenate([match_indices, np.flatnonzero(is_known_duplicate)])
        ]
        return exchange.pack(
            POSITION_DTYPE,
            hits["doc_id"],
            n_buckets,
            doc_id=hits["doc_id"],
            place=hits["place"],
        )

    # Sort to make the chunks deterministic: a retried task must resolve the same duplicates locally.
    shuffle_blocks = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        partition_occurrences,
        exchange.SHUFFLE_BLOCK_SCHEMA,
        exchange.SEGMENT_BYTES,
    )
    hits = exchange.map_buckets(
        shuffle_blocks, record_dtype, probe_index, exchange.SHUFFLE_BLOCK_SCHEMA
    )
    return stored(
        exchange.map_buckets(hits, POSITION_DTYPE, _merge_hits_into_runs, RUNS_SCHEMA)
    )


def _to_binary_keys(values: np.ndarray, key_bytes: int) -> pa.FixedSizeBinaryArray:
    return pa.Array.from_buffers(
        pa.binary(key_bytes), len(values), [None, pa.py_buffer(values.tobytes())]
    )


def _merge_hits_into_runs(hits: np.ndarray) -> pa.RecordBatch:
    doc_ids = pa.array(hits["doc_id"]).dictionary_encode()
    packed_positions = np.sort(
        doc_ids.indices.to_numpy().astype(np.int64) << 32 | hits["place"]
    )
    run_offsets = find_run_offsets(packed_positions - np.arange(len(packed_positions)))
    run_starts, run_ends = (
        Ragged.from_rows(
            bounds.astype(np.int32), bounds >> 32, len(doc_ids.dictionary)
        ).to_lists()
        for bounds in (
            packed_positions[run_offsets[:-1]],
            packed_positions[run_offsets[1:] - 1],
        )
    )
    return pa.record_batch(
        {"doc_id": doc_ids.dictionary, "firsts": run_starts, "lasts": run_ends}
    )


def _build_run_mask(
    chunk: pa.RecordBatch, offsets: np.ndarray, before: int, after: int
) -> np.ndarray:
    """Return a mask of the words covered by their document's runs, each extended by `before` and `after` words."""
    run_starts = Ragged.from_lists(chunk["firsts"])
    run_ends = Ragged.from_lists(chunk["lasts"])
    doc_offsets = offsets[run_starts.rows()]
    size = offsets[-1] + 1
    start_counts = np.bincount(
        doc_offsets + np.maximum(run_starts.values - before, 0), minlength=size
    )
    end_counts = np.bincount(doc_offsets + run_ends.values + after + 1, minlength=size)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_duplicate_spans(window: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    is_removed = _build_run_mask(chunk, words.offsets, before=0, after=window - 1)
    retained_indices = np.flatnonzero(~is_removed)
    removed_indices = np.flatnonzero(is_removed)
    retained_words = Ragged(
        words.strings(retained_indices),
        np.searchsorted(retained_indices, words.offsets),
    )
    row_indices = Ragged(
        removed_indices, np.searchsorted(removed_indices, words.offsets)
    ).rows()
    run_offsets = find_run_offsets(
        removed_indices - np.arange(len(removed_indices)) + row_indices
    )
    span_rows = row_indices[run_offsets[:-1]]
    starts = removed_indices[run_offsets[:-1]] - words.offsets[span_rows]
    spans = Ragged.from_rows(
        to_struct_array(start=starts, end=starts + np.diff(run_offsets)),
        span_rows,
        len(chunk),
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": pc.binary_join(retained_words.to_lists(), " "),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets) - retained_words.lengths(),
            "repeats": spans.to_lists(),
        }
    )
