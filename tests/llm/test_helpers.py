"""Tests for word splitting, hashing, shuffle blocks and corpus helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from nightrate.llm import exchange
from nightrate.llm.corpus import (
    get_chunk_slices,
    prepare_texts,
    filter_most_frequent,
    exclude_ids,
)
from nightrate.llm.words import split_terms, split_words, hash_windows
from tests.llm.texts import EDGE_CASE_ROWS, deduplicate_by_id, words_of
from tests.support import collect_sorted_rows


@given(st.lists(st.text("ab \n\x00é\u00a0", max_size=40), min_size=1))
def test_words_and_hashes_match_regex_reference(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings(np.arange(len(words.starts))).to_pylist() == expected
    assert words.hashes().lengths().tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().values.tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.text("ab", max_size=200), st.integers(1, 40))
def test_window_hashes_are_equal_iff_windows_are_equal(letters, width):
    hashes = hash_windows(
        split_words(pa.array([" ".join(letters)])).hashes().values, width
    ).tolist()
    windows = [
        letters[start : start + width] for start in range(len(letters) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_terms_are_split_on_unicode_punctuation():
    terms = split_terms(pa.array(["“Été”—l’an 20,\u00a0日本。"]))
    assert terms.strings(np.arange(len(terms.starts))).to_pylist() == [
        "Été",
        "l",
        "an",
        "20",
        "日本",
    ]


def test_chunks_respect_byte_and_row_limits():
    texts = pa.array([""] * 100 + ["x" * 10_000] + ["y" * 100] * 30)
    chunks = get_chunk_slices(texts, 1024)
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(len(texts))
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 4


def test_shuffle_groups_records_by_partition_key(spark):
    record_dtype = np.dtype([("key", "i8"), ("value", "u2")])

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.pack(
                record_dtype, ids % 7 - 3, 4, key=ids % 7 - 3, value=ids
            )
            yield exchange.pack(record_dtype, ids[:0], 4, key=ids[:0], value=ids[:0])

    def sum_by_key(records):
        keys, key_indices = np.unique(records["key"], return_inverse=True)
        return pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, records["value"])}
        )

    blocks_df = spark.range(0, 1000, numPartitions=3).mapInArrow(
        pack_batches, exchange.SHUFFLE_BLOCK_SCHEMA
    )
    totals_df = exchange.map_buckets(
        blocks_df, record_dtype, sum_by_key, "key long, total double"
    )
    assert collect_sorted_rows(totals_df) == [
        (key - 3, sum(range(key, 1000, 7))) for key in range(7)
    ]


def test_filter_most_frequent_never_exceeds_limit(table):
    counts_df = table("key long, count long", enumerate([900, 50, 50, 50, 7, 1]))
    assert [
        filter_most_frequent(counts_df, limit).count() for limit in (0, 3, 4, 6)
    ] == [0, 1, 4, 6]


def test_prepare_texts_deduplicates_and_replaces_invalid_utf8(corpus):
    # These bytes are deliberately invalid UTF-8.
    malformed_text = when(
        col("doc_id") == 9003, lit(b"a\xff").cast("string")
    ).otherwise(col("text"))
    texts_df = prepare_texts(corpus(EDGE_CASE_ROWS).withColumn("text", malformed_text))
    assert collect_sorted_rows(texts_df) == sorted(
        (deduplicate_by_id(EDGE_CASE_ROWS) | {9003: "a\ufffd"}).items()
    )


def test_exclude_ids_drops_matches_and_preserves_column_order(table, both_plans):
    documents_df = table(
        "text string, doc_id long", [("a", 1), ("b", 2), ("b", 2), ("c", None)]
    )
    assert collect_sorted_rows(
        exclude_ids(documents_df, table("doc_id long", [(2,), (2,), (7,)]))
    ) == [("a", 1), ("c", None)]
