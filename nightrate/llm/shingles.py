"""Build each document's set of word shingles, ordered by ascending document frequency."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm import exchange
from nightrate.llm.arrays import Ragged, concat_ranges
from nightrate.llm.corpus import (
    Shared,
    map_chunks,
    filter_most_frequent,
    estimate_num_partitions,
    stored,
)
from nightrate.llm.words import split_words, hash_windows

# One shingle of a document, with its document frequency. `frequency` has two sentinel values: UNCOUNTED marks a shingle
# that has not been counted yet, and SET_SIZE marks a record whose `shingle` field holds the document's set size.
ENTRY_DTYPE = np.dtype([("doc_id", "i8"), ("shingle", "i8"), ("frequency", "i4")])
UNCOUNTED, SET_SIZE = 0, -1
# Shingles found in at least this many documents of a chunk are pre-aggregated, and the most frequent are broadcast.
MIN_CHUNK_FREQUENCY = 4
MAX_COMMON_SHINGLES = 1 << 20


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the 64-bit hashes of each text's distinct shingles, after lowercasing ASCII letters.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes = split_words(pc.ascii_lower(texts)).hashes()
    n_words = word_hashes.lengths()
    padded_offsets = word_hashes.offsets + (width - 1) * np.arange(len(word_hashes) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes.values
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_windows(padded, width)[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ].view(np.int64)
    row_indices = np.repeat(np.arange(len(word_hashes)), n_shingles)
    is_first = ~pd.Index(shingles + row_indices).duplicated()
    return Ragged.from_rows(shingles[is_first], row_indices[is_first], len(word_hashes))


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's set size and the shingles it shares with other documents.

    The result consists of shuffle blocks of ENTRY_DTYPE records, bucketed by document. Each shingle is counted in its
    hash bucket. To avoid skew, common shingles instead get their frequency from a broadcast lookup table and are
    partitioned by `doc_id`.
    """
    n_buckets = estimate_num_partitions(texts, exchange.BUCKET_TEXT_BYTES)
    common_frequencies = Shared(_count_common_shingles(texts, width))

    def partition_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(chunk["text"], width)
        doc_ids = chunk["doc_id"].to_numpy()
        frequencies = (
            common_frequencies.get()
            .reindex(shingle_sets.values, fill_value=UNCOUNTED)
            .to_numpy()
        )
        fields = {
            "doc_id": np.concatenate([doc_ids, doc_ids[shingle_sets.rows()]]),
            "shingle": np.concatenate([shingle_sets.lengths(), shingle_sets.values]),
            "frequency": np.concatenate(
                [np.full(len(shingle_sets), SET_SIZE), frequencies]
            ),
        }
        partition_keys = np.where(
            fields["frequency"] == UNCOUNTED, fields["shingle"], fields["doc_id"]
        )
        return exchange.pack(ENTRY_DTYPE, partition_keys, n_buckets, **fields)

    def count_shared_shingles(entries: np.ndarray) -> pa.RecordBatch:
        is_uncounted = entries["frequency"] == UNCOUNTED
        codes, _ = pd.factorize(entries["shingle"][is_uncounted])
        entries["frequency"][is_uncounted] = np.bincount(codes)[codes]
        shared = entries[entries["frequency"] != 1]
        return exchange.pack(
            ENTRY_DTYPE,
            shared["doc_id"],
            n_buckets,
            **{name: shared[name] for name in ENTRY_DTYPE.names}
        )

    shuffle_blocks = map_chunks(
        texts, partition_shingles, exchange.SHUFFLE_BLOCK_SCHEMA, exchange.SEGMENT_BYTES
    )
    return exchange.map_buckets(
        shuffle_blocks,
        ENTRY_DTYPE,
        count_shared_shingles,
        exchange.SHUFFLE_BLOCK_SCHEMA,
    )


def _count_common_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Return approximate document frequencies of the most common shingles, indexed by shingle.

    A shingle is counted only in the chunks where it is common, which is accurate enough for ordering.
    """
    chunk_counts = map_chunks(
        texts,
        partial(_count_common_in_chunk, width),
        "shingle long, count long",
        exchange.SEGMENT_BYTES,
    )
    totals = stored(chunk_counts.groupBy("shingle").agg(F.sum("count").alias("count")))
    top_shingles = filter_most_frequent(totals, MAX_COMMON_SHINGLES).toArrow()
    frequencies = np.minimum(
        top_shingles["count"].to_numpy(), np.iinfo(np.int32).max
    ).astype(np.int32)
    return pd.Series(frequencies, top_shingles["shingle"].to_numpy())


def _count_common_in_chunk(width: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    codes, shingles = pd.factorize(build_shingle_sets(chunk["text"], width).values)
    counts = np.bincount(codes)
    return pa.record_batch({"shingle": shingles, "count": counts}).filter(
        counts >= MIN_CHUNK_FREQUENCY
    )
