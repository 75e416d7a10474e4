"""Tests for token encoding, sequence packing and token files, using full-text tokenization as the reference."""

import random
import zlib
from functools import cache
from itertools import accumulate, islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from nightrate.llm import queries
from nightrate.llm.arrays import Ragged
from nightrate.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from nightrate.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from nightrate.llm.token_files import (
    decode_shard,
    encode_shard,
    read_token_files,
    write_token_files,
)
from nightrate.llm.tokens import WORDS_PER_LINE, Encoder, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, deduplicate_by_id, random_text
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\t\r.,!'\"#|<1éİΣ\u00a0\u0085\u2003\u3000\u0301日😀\x00\x1c"]
FRAGMENTS += ["  ", "word", "s", "<|endoftext|>"]


@cache
def loaded(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(Path(resolve_tokenizer_path(name)).read_text(), 7)


def encode_token_ids(name, text, eos_id):
    return np.array(
        [*loaded(name)[0].encode(text or "", add_special_tokens=False).ids, eos_id],
        "<u4",
    ).tobytes()


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, queries.FILE_VOCABULARY])
@settings(max_examples=300)
@example(["\n\n", "."])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_fragments_match_full_text_tokenization(name, texts):
    assert loaded(name)[1].encode(pa.array(texts)).to_bytes().to_pylist() == [
        encode_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, queries.FILE_VOCABULARY])
@pytest.mark.parametrize("n_words", [1, WORDS_PER_LINE, 3 * WORDS_PER_LINE + 1])
@pytest.mark.parametrize("letters", ["etaS", "aéΣ日", "aİbc"])
def test_batched_words_match_per_word_tokenization(name, n_words, letters):
    words = [
        " " + "".join(word) for word in islice(product(letters, repeat=5), n_words)
    ]
    assert loaded(name)[1].encode(pa.array(words)).to_bytes().to_pylist() == [
        encode_token_ids(name, word, 7) for word in words
    ]


def test_encoder_falls_back_to_full_text_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.FILE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids = Encoder(tokenizer.to_str(), 7).encode(pa.array(["Well, yes."]))
    assert ids.values.tolist() == [*tokenizer.encode("Well, yes.").ids, 7]


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_best_fit_matches_linear_scan_of_open_bins(lengths, max_open):
    loads, open_bins = {}, set()
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, 20, max_open), strict=True
    ):
        open_loads = sorted(load for load, _ in open_bins)
        assert (
            offset
            == loads.get(bin_id, 0)
            == max((load for load in open_loads if load + length <= 20), default=0)
        )
        if offset or (len(open_bins) == max_open and length < 20):
            open_bins.remove(
                next(
                    open_bin
                    for open_bin in open_bins
                    if open_bin[0] == (offset or open_loads[-1])
                )
            )
        loads[bin_id] = offset + length
        if loads[bin_id] < 20:
            open_bins.add((loads[bin_id], bin_id))


def test_packed_sequences_contain_every_token_once_without_gaps(corpus):
    rows = [
        *((seed, random_text(seed, seed % 90)) for seed in range(400)),
        *EDGE_CASE_ROWS,
    ]
    name = queries.PACKING_VOCABULARY
    pieces_df = tokenize_into_pieces(corpus(rows), resolve_tokenizer_path(name), 0, 128)
    packed_df = pack_pieces(pieces_df, 128, open_sequences=32)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = dict.fromkeys(deduplicate_by_id(rows), b"")
    for piece in sorted(packed_rows):
        assert piece.start == 128 * piece.piece == len(restored[piece.doc_id]) // 4
        restored[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert restored == {
        doc_id: encode_token_ids(name, text, 0)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert max(map(len, sequences.values())) == 4 * 128
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored.values()))
        > 0.98 * 4 * 128 * len(sequences)
    )
    assert sorted(
        pack_pieces(packed_df.repartition(5), 128, open_sequences=32).collect()
    ) == sorted(packed_rows)


def test_packing_query_uses_near_minimal_sequence_count(spark, tiny):
    pieces = queries.packed_sequences(spark, tiny.root).toPandas()
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048 + 1
    ids = {
        row.doc_id: encode_token_ids(queries.PACKING_VOCABULARY, row.text, 0)
        for row in tiny.read("documents").collect()
    }
    assert 4 * pieces.length.sum() == sum(map(len, ids.values()))
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start :][: 4 * 2048]
        )


@pytest.mark.parametrize("length", [1, 65, MAX_BLOCK_IDS])
def test_blocks_round_trip_in_batch_and_individually(length):
    rng = np.random.default_rng(0)
    rows = [np.zeros(length), np.arange(length) % 3, rng.integers(200_000, size=length)]
    blocks = np.array([*rows, *(rng.zipf(1.3, (40, length)) % 50_000)], "<u4")
    encoded = encode_blocks(blocks)
    np.testing.assert_array_equal(decode_blocks(encoded, length), blocks)
    np.testing.assert_array_equal(decode_blocks(encoded[5:6], length), blocks[5:6])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    uniform = rng.integers(64, size=4096)
    skewed = rng.geometric(0.5, 4096)
    first_order = np.resize(rng.permutation(64), 4096)
    second_order = np.resize(rng.integers(64, size=200), 4096)
    bits_per_token = [
        8 * len(block) / 4096
        for block in encode_blocks(
            np.array([uniform, skewed, first_order, second_order], "<u4")
        )
    ]
    assert np.all(np.array(bits_per_token) < [6.4, 2.6, 0.5, 2.0])


def test_decode_shard_detects_corruption_and_truncation():
    ids = Ragged(np.arange(60, dtype="<u4") ** 2 % 23, np.array([0, 20, 60]))
    shard = encode_shard(np.array([3, 4]), ids)
    # Corrupt one byte per copy. Skip the last eight bytes, which only add precision to the range coder's final interval.
    flipped = [
        shard[:i] + bytes([shard[i] ^ 0x41]) + shard[i + 1 :]
        for i in range(len(shard) - 8)
    ]
    for corrupted in [*flipped, shard[:10], shard[:70], shard[:-20]]:
        with pytest.raises(CorruptDataError):
            decode_shard(corrupted)


def test_token_files_round_trip_in_document_order(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("nightrate.llm.token_files.TASK_TEXT_BYTES", 200_000)
    monkeypatch.setattr("nightrate.llm.token_files.TOKENIZING_CHUNK_BYTES", 5_000)
    rows = [
        *(
            (seed, random_text(seed, seed % 90))
            for seed in random.Random(0).sample(range(500), 100)
        ),
        *EDGE_CASE_ROWS,
    ]
    folder = str(tmp_path / "token files")
    name = queries.FILE_VOCABULARY
    assert (
        write_token_files(
            corpus(rows), folder, resolve_tokenizer_path(name), 2, shard_ids=3_000
        ).count()
        > 3
    )
    Path(folder, "shard-0-of-a-lost-task.ids").write_bytes(b"NRI1")
    ids = {
        doc_id: encode_token_ids(name, text, 2)
        for doc_id, text in sorted(deduplicate_by_id(rows).items())
    }
    lengths = [len(token_bytes) // 4 for token_bytes in ids.values()]
    assert collect_sorted_rows(read_token_files(spark, folder)) == list(
        zip(ids, accumulate([0, *lengths]), lengths, ids.values())
    )


def test_token_file_query_checksums_match_tokenizer(spark, tiny):
    documents = tiny.read("documents").collect()
    expected = sorted(
        (row.doc_id, zlib.crc32(encode_token_ids(queries.FILE_VOCABULARY, row.text, 2)))
        for row in documents
    )
    assert (
        collect_sorted_rows(
            queries.token_file_contents(spark, tiny.root), "doc_id", "ids_crc32"
        )
        == expected
    )


def test_empty_input_produces_no_sequences_or_files(spark, corpus, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.FILE_VOCABULARY)
    assert (
        pack_pieces(tokenize_into_pieces(corpus([]), tokenizer_path, 0, 8), 8).collect()
        == []
    )
    assert (
        write_token_files(corpus([]), str(tmp_path), tokenizer_path, 2).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
