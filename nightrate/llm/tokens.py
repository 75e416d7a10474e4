"""Encode texts as token ids, using a vocabulary file from the `tokenizers` library.

Tokenizing a text is far more expensive than looking up its words in a cache, and words repeat throughout a corpus.
Texts are therefore split at boundaries that no token spans, and each worker tokenizes only uncached fragments.
"""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightrate.llm.arrays import Ragged, lengths_to_offsets
from nightrate.llm.corpus import Shared, release_memory
from nightrate.llm.words import WordSpans, classify_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZING_CHUNK_BYTES = 2 << 20
MAX_CACHED_IDS = 1 << 23
FRAGMENTS_PER_CALL = 1024
WORDS_PER_LINE = 128
PLAIN_WORD_PATTERN = r"\A \pL+\z"
# The character that represents a space in byte-level BPE vocabularies.
BPE_SPACE_MARKER = "Ġ"

# Character class lookup tables, indexed by byte value. Non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3.
SEPARATOR_TABLE = bytes(byte in b" \n" for byte in range(256))
VISIBLE_CHAR_TABLE = bytes(
    0x20 < byte < 0x7F or byte > 0xC2 and not 0xE1 <= byte <= 0xE3
    for byte in range(256)
)
LETTER_TABLE = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
PUNCTUATION_TABLE = bytes(byte in b'!"#$%&()*,.:;?' for byte in range(256))
# Fragment caching is enabled for a tokenizer only if it leaves the token ids of this text unchanged.
PROBE_TEXT = 'The U.S. it\'s 1,250.75 (or so)!  Why?\n\nNo: état,\n  x=f(y); "a&b" 50% #1 ...\r\nÉté  \n日本 語.\n'


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_shared_encoder(path: str, end_id: int) -> Shared["Encoder"]:
    """Load an Encoder to share with tasks. The file is read on the driver, so executors don't need a copy."""
    with open(path, encoding="utf-8") as file:
        return Shared(Encoder(file.read(), end_id))


class Encoder:
    """Encodes texts as token ids, appending `end_id` to each. Special tokens in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._takes_fragments = self._marks_word_ends = False
        self._is_word_edge = np.empty(0, bool)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text. `texts` must not contain nulls."""
        if self._tokenizer is None:
            self._load()
        ids = (
            self._by_fragment(texts)
            if self._takes_fragments
            else self._tokenize(texts.to_pylist())
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            lengths_to_offsets(ids.lengths() + 1),
        )

    def _load(self) -> None:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_word_ends, self._is_word_edge = bool(suffix), np.zeros(
            max(vocabulary.values()) + 1, bool
        )
        for token, token_id in vocabulary.items():
            self._is_word_edge[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(BPE_SPACE_MARKER)
            )
        actual_ids = self._by_fragment(pa.array([PROBE_TEXT]))
        expected_ids = self._tokenize([PROBE_TEXT])
        self._takes_fragments = np.array_equal(actual_ids.values, expected_ids.values)
        release_memory()

    def _forget(self) -> None:
        """Reset the fragment cache. `_hashes` is kept sorted, and `_rows` maps each hash to its row in `_ids`."""
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids = Ragged(np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64))

    def _tokenize(self, texts: list[str]) -> Ragged:
        """Encode batches of texts as pretokenized sequences, which keeps texts separate without an Encoding for each."""
        ids, row_indices = [], [np.empty(0, int)]
        for batch_start in range(0, len(texts), FRAGMENTS_PER_CALL):
            batch = texts[batch_start : batch_start + FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            row_indices.append(batch_start + np.array(encoding.word_ids, int))
        return Ragged.from_rows(
            np.array(ids, TOKEN_ID_DTYPE), np.concatenate(row_indices), len(texts)
        )

    def _tokenize_plain_words(self, words: pa.Array) -> Ragged:
        """Tokenize words as concatenated lines, which halves the cost, then split the ids at word-boundary tokens."""
        word_bytes = Ragged.from_bytes(words)
        lines = Ragged(
            word_bytes.values,
            np.append(word_bytes.offsets[::WORDS_PER_LINE], word_bytes.offsets[-1]),
        ).to_bytes()
        encodings = self._tokenizer.encode_batch_fast(
            lines.view(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        boundaries = np.flatnonzero(self._is_word_edge[ids])
        if len(boundaries) != len(words):
            return self._tokenize(words.to_pylist())
        return Ragged(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._marks_word_ends
                else np.append(boundaries, len(ids))
            ),
        )

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Tokenize and cache new fragments, and return their row indices in `_ids`."""
        is_plain = pc.match_substring_regex(fragments, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._tokenize_plain_words(fragments.filter(is_plain))
        other_ids = self._tokenize(fragments.filter(~is_plain).to_pylist())
        cache_rows = (
            len(self._ids)
            - 1
            + np.where(
                is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum()
            )
        )
        self._ids = Ragged.stacked(self._ids, plain_ids, other_ids)
        return cache_rows

    def _by_fragment(self, texts: pa.Array) -> Ragged:
        if len(self._ids.values) + len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        fragments = _split_fragments(texts)
        codes, hashes = pd.factorize(
            fragments.hashes().values, sort=True, size_hint=len(fragments.starts) // 4
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]
        cache_misses = np.flatnonzero(~is_cached)

        cache_rows = np.empty(len(hashes), np.int32)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        cache_rows[is_cached], cache_rows[cache_misses] = self._rows[
            positions[is_cached]
        ], self._remember(fragments.strings(representative_indices[cache_misses]))
        self._hashes = np.insert(
            self._hashes, positions[cache_misses], hashes[cache_misses]
        )
        self._rows = np.insert(
            self._rows, positions[cache_misses], cache_rows[cache_misses]
        )

        ids = self._ids.take(cache_rows).take(codes)
        return Ragged(ids.values, ids.offsets[fragments.offsets])


def _split_fragments(texts: pa.Array) -> WordSpans:
    """Split before the last space or newline preceding a word, after that newline, and before trailing punctuation."""
    text_bytes = Ragged.from_bytes(texts)
    prev_bytes = text_bytes.values[:-1]
    next_bytes = text_bytes.values[1:]
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    is_last_separator = (
        classify_bytes(prev_bytes, SEPARATOR_TABLE)
        & classify_bytes(next_bytes, VISIBLE_CHAR_TABLE)
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= classify_bytes(prev_bytes, LETTER_TABLE) & classify_bytes(
        next_bytes, PUNCTUATION_TABLE
    ) | is_last_separator & (prev_bytes == ord("\n"))
    is_boundary[:-2] |= is_last_separator
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        text_bytes.values,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, text_bytes.offsets),
    )
