"""The words of a batch of texts, and 64-bit hashes of words and of windows of words, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.functions.arrays import mix64
from nightrate.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# For each byte value, whether it belongs to a word.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# For each length up to eight, the mask that keeps so many bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word `i` is `data[starts[i] : ends[i]]`, and text `j` has the words from `offsets[j]` to `offsets[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """The hash of each word, with one row per text."""
        return Ragged(
            hash_spans(self.data, self.starts, self.ends - self.starts), self.offsets
        )

    def strings(self, chosen: np.ndarray) -> pa.StringArray:
        """The words with the given numbers."""
        lengths = self.ends[chosen] - self.starts[chosen]
        spelled = Ragged(
            self.data[concat_ranges(self.starts[chosen], lengths)],
            lengths_to_offsets(lengths),
        )
        return spelled.to_bytes().view(pa.string())


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Look up each byte in a table of 256 truth values."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
    """The longest runs of word bytes in each text; by default, whatever lies between ASCII white space."""
    text = Ragged.from_bytes(texts)
    inside = classify_bytes(text.values, word_bytes)
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[text.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return WordSpans(text.values, starts, ends, np.searchsorted(starts, text.offsets))


def split_terms(texts: pa.Array) -> WordSpans:
    """The runs of letters, marks and digits of any script in each text."""
    return split_words(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "),
        ALPHANUMERIC_TABLE,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes. Stretches are read eight bytes at a time, all of them at once."""
    eights = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(eights[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    n_further = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, n_further)
    skipped = 8 * concat_ranges(1, n_further)
    further = mix64(
        eights[starts[owner] + skipped]
        & LEADING_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    )
    np.add.at(hashes, owner, mix64(further + skipped.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, built from those of windows half as wide."""
    if width == 1:
        return hashes
    half = width // 2
    halves = hash_windows(hashes, half)
    doubled = mix64(halves[:-half]) + halves[half:]
    return mix64(doubled[:-1]) + hashes[width - 1 :] if width % 2 else doubled


def find_window_starts(words: Ragged, width: int) -> np.ndarray:
    """The positions at which a window of `width` words fits within one text."""
    return concat_ranges(words.offsets[:-1], np.maximum(words.lengths() - width + 1, 0))
