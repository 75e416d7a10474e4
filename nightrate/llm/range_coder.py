"""An adaptive context-mixing range coder for blocks of token ids, for use inside tasks.

Each block starts from an empty model, so it can be decoded on its own. That also lets NumPy code thousands of blocks
side by side: every step of the loops below handles the next id of all blocks. A block is stored as

    CRC-32 of its ids | size of its alphabet in bytes | its distinct ids, as compressed gaps | the coder's output
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import zstandard

from nightrate.llm.arrays import Ragged, lengths_to_offsets, count_values

BLOCK_HEADER_FORMAT = "<II"
BLOCK_HEADER_BYTES = struct.calcsize(BLOCK_HEADER_FORMAT)
MAX_BLOCK_IDS = 4096
SYMBOL_DTYPE = np.int16
ORDER_2_SLOTS = 2048
ORDER_2_MULTIPLIER = 1237
# Order-0 counts are brought up to date after so many ids of a block.
RECOUNT_STEPS = (64, 192, 512, 1024, 2048)
# A weight moves 1/32 of the way to its target with each id, and stays below the limit.
ADAPTATION_SHIFT = 5
MAX_WEIGHT = 1 << 18
# The coder's range has at most 62 bits. When it is down to 30, a digit of 32 bits is written or read.
RANGE_BITS, DIGIT_BITS = 62, 32
MIN_RANGE = 1 << RANGE_BITS - DIGIT_BITS


class CorruptDataError(ValueError):
    """Stored ids don't match their checksum, or can't be decoded at all."""


class _ContextMixingModel:
    """The prediction of the next symbol of each block. A symbol is the place of an id in its block's alphabet.

    Order 0 gives each symbol a frequency of one plus its count. Orders 1 and 2 each add a weight to the symbol that
    last followed the same context. A weight tracks how often its order was right, separately for four situations:
    whether the two orders agree, and whether order 2 was right last time.

    Most of the time goes into fetching from memory, so the tables hold 16-bit numbers, and one entry has all that is
    known of a symbol: the frequencies below it, and what last followed it. An extra entry closes each alphabet.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        self._bounds = lengths_to_offsets(alphabet_sizes + 1)
        blocks = np.arange(len(alphabet_sizes))
        entries = np.zeros(2 * self._bounds[-1], SYMBOL_DTYPE)
        self._origins = 2 * self._bounds[:-1]
        self._below = entries
        self._after_one = entries[1:]
        self._through = entries[2:]
        self._after_two = np.zeros(len(blocks) * ORDER_2_SLOTS, SYMBOL_DTYPE)
        self._slot_origins = blocks * ORDER_2_SLOTS
        self._weights_1, self._weights_2 = np.zeros((2, 4 * len(blocks)), np.int32)
        self._situation_origins = 4 * blocks
        self._last_outcome = np.zeros(len(blocks), np.uint8)
        self._last = self._last_but_one = np.zeros(len(blocks), SYMBOL_DTYPE)
        self._last_entries = self._origins
        self._counts = np.ones(self._bounds[-1], SYMBOL_DTYPE)
        self._n_seen = 0
        self._counts[self._bounds[1:] - 1] = 0
        self._tabulate()

    def predict(self) -> np.ndarray:
        """Look up the contexts, and return the total of all frequencies."""
        self._slots = self._slot_origins + (
            self._last_but_one * ORDER_2_MULTIPLIER + self._last & ORDER_2_SLOTS - 1
        )
        self._guess_1, self._guess_2 = _take_unchecked(
            self._after_one, self._last_entries
        ), _take_unchecked(self._after_two, self._slots)
        self._situations = self._situation_origins + (
            self._last_outcome + (self._guess_1 == self._guess_2)
        )
        self._weight_1 = _take_unchecked(self._weights_1, self._situations)
        self._weight_2 = _take_unchecked(self._weights_2, self._situations)
        self._total = self._count_totals + self._weight_1 + self._weight_2
        return self._total.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """The symbols whose intervals hold the given cumulative frequencies."""
        lower_weight = self._weight_2 + (self._weight_1 - self._weight_2) * (
            self._guess_1 < self._guess_2
        )
        lower = np.minimum(self._guess_1, self._guess_2)
        upper = np.maximum(self._guess_1, self._guess_2)
        ranks = targets.astype(np.int32)
        for guess, weight in (
            (lower, lower_weight),
            (upper, self._weight_1 + self._weight_2 - lower_weight),
        ):
            ranks = np.minimum(
                ranks,
                np.maximum(
                    _take_unchecked(self._below, self._origins + 2 * guess),
                    ranks - weight,
                ),
            )
        if self._by_rank is None:
            symbols = np.arange(MAX_BLOCK_IDS + 1, dtype=SYMBOL_DTYPE)
            rows = [
                symbols[: len(counts)].repeat(counts)
                for counts in np.split(self._counts, self._bounds[1:-1])
            ]
            self._by_rank = Ragged(
                np.concatenate(rows), lengths_to_offsets(self._count_totals)
            )
        return _take_unchecked(self._by_rank.values, self._by_rank.offsets[:-1] + ranks)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return where each symbol's interval starts and how wide it is, and learn from the symbols."""
        entries = self._origins + 2 * symbols
        weight_1 = self._weight_1
        weight_2 = self._weight_2
        right_1 = self._guess_1 == symbols
        right_2 = self._guess_2 == symbols
        below = _take_unchecked(self._below, entries)
        widths = (
            weight_1 * right_1
            + weight_2 * right_2
            + (_take_unchecked(self._through, entries) - below)
        )
        starts = (
            weight_1 * (self._guess_1 < symbols)
            + weight_2 * (self._guess_2 < symbols)
            + below
        )

        self._weights_1[self._situations] = self._adapted(weight_1, right_1 > right_2)
        self._weights_2[self._situations] = self._adapted(weight_2, right_2)
        self._after_one[self._last_entries] = self._after_two[self._slots] = symbols
        self._last_outcome = 2 * right_2.view(np.uint8)
        self._last_but_one, self._last, self._last_entries = (
            self._last,
            symbols,
            entries,
        )
        self._n_seen += 1
        if self._n_seen <= RECOUNT_STEPS[-1]:
            np.add.at(self._counts, entries >> 1, SYMBOL_DTYPE(1))
        if self._n_seen in RECOUNT_STEPS:
            self._tabulate()
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _adapted(self, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(
            weights + (self._total * right - weights >> ADAPTATION_SHIFT), MAX_WEIGHT
        )

    def _tabulate(self) -> None:
        self._count_totals = (np.diff(self._bounds) - 1 + self._n_seen).astype(np.int32)
        # Subtracting its total at the end of each alphabet restarts the running sum.
        steps = self._counts.copy()
        steps[self._bounds[1:] - 1] = -self._count_totals
        self._through[::2] = steps[:-1].cumsum(dtype=SYMBOL_DTYPE)
        self._by_rank = None


def encode_blocks(blocks: np.ndarray) -> list[bytes]:
    """Compress each row of a matrix of unsigned 32-bit ids, which has at most MAX_BLOCK_IDS columns."""
    alphabets, symbols = _to_symbols(blocks)
    model = _ContextMixingModel(alphabets.lengths())
    low = np.zeros(len(blocks), np.uint64)
    span = np.full(len(blocks), 1 << RANGE_BITS, np.uint64)
    owners, digits = [], []
    for step in symbols:
        unit = span // model.predict()
        starts, widths = model.observe(step)
        low += unit * starts
        span = unit * widths
        (narrow,) = (span <= MIN_RANGE).nonzero()
        settled = low[narrow]
        owners.append(narrow.astype(np.min_scalar_type(len(blocks))))
        digits.append(settled >> RANGE_BITS - DIGIT_BITS)
        low[narrow] = (settled & MIN_RANGE - 1) << DIGIT_BITS
        span[narrow] <<= DIGIT_BITS
    del model, symbols

    owners = np.concatenate(owners)
    digits = np.concatenate(digits)
    written = Ragged(
        np.argsort(owners, kind="stable"),
        lengths_to_offsets(np.bincount(owners, minlength=len(blocks))),
    )
    compressor = zstandard.ZstdCompressor(level=1)
    encoded = []
    for block, ids in enumerate(blocks):
        gaps = np.ediff1d(alphabets[block], to_begin=alphabets[block][0])
        alphabet = compressor.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes())
        output = _propagate_carries(digits[written[block]], int(low[block]))
        encoded.append(
            struct.pack(BLOCK_HEADER_FORMAT, zlib.crc32(ids), len(alphabet))
            + alphabet
            + output
        )
    return encoded


def decode_blocks(encoded: Sequence[bytes], length: int) -> np.ndarray:
    """The inverse of `encode_blocks`, for any of its blocks. Raises CorruptData unless all checksums match."""
    blocks = np.empty((len(encoded), length), "<u4")
    try:
        checksums, alphabets, outputs = zip(*map(_parse_block, encoded))
        # Damaged output leads the arithmetic astray, which the checksums show unless it leaves the tables first.
        with np.errstate(divide="ignore", over="ignore"):
            symbols = _decode_symbols(
                np.array([len(alphabet) for alphabet in alphabets]), outputs, length
            )
    except (struct.error, zstandard.ZstdError, ValueError, IndexError) as error:
        raise CorruptDataError("A block of ids is damaged.") from error
    for block, checksum in enumerate(checksums):
        blocks[block] = _take_unchecked(alphabets[block], symbols[:, block])
        if zlib.crc32(blocks[block]) != checksum:
            raise CorruptDataError("A block of ids doesn't match its checksum.")
    return blocks


def _decode_symbols(
    alphabet_sizes: np.ndarray, outputs: Sequence[np.ndarray], length: int
) -> np.ndarray:
    """The symbols that the coder's outputs stand for, with one row per step and one column per block."""
    model = _ContextMixingModel(alphabet_sizes)
    digits = np.concatenate(outputs, dtype=np.uint32)
    read = lengths_to_offsets([len(output) for output in outputs])[:-1] + 2
    code = digits[read - 2].astype(np.uint64) << DIGIT_BITS | digits[read - 1]
    span = np.full(len(outputs), 1 << RANGE_BITS, np.uint64)
    symbols = np.empty((length, len(outputs)), SYMBOL_DTYPE)
    for step in symbols:
        unit = span // model.predict()
        step[:] = model.find(code // unit)
        starts, widths = model.observe(step)
        code -= unit * starts
        span = unit * widths
        (narrow,) = (span <= MIN_RANGE).nonzero()
        places = _take_unchecked(read, narrow)
        code[narrow] = _take_unchecked(code, narrow) << DIGIT_BITS | _take_unchecked(
            digits, places
        )
        span[narrow] <<= DIGIT_BITS
        read[narrow] = places + 1
    return symbols


def _take_unchecked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """`table[places]`, without the time that it takes to check the places."""
    return table.take(places, mode="clip")


def _to_symbols(blocks: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Each block's distinct ids, and the ids as symbols with one row per step and one column per block."""
    symbols = np.empty(blocks.shape, SYMBOL_DTYPE)
    alphabets = []
    symbol_by_id = np.empty(int(blocks.max()) + 1, SYMBOL_DTYPE)
    numbers = np.arange(MAX_BLOCK_IDS, dtype=SYMBOL_DTYPE)
    for block, ids in enumerate(blocks):
        alphabet, _ = count_values(ids)
        symbol_by_id[alphabet] = numbers[: len(alphabet)]
        symbols[block] = _take_unchecked(symbol_by_id, ids)
        alphabets.append(alphabet)
    sizes = [len(alphabet) for alphabet in alphabets]
    return Ragged(
        np.concatenate(alphabets), lengths_to_offsets(sizes)
    ), np.ascontiguousarray(symbols.T)


def _propagate_carries(digits: np.ndarray, low: int) -> bytes:
    """The lower end of the final interval. A digit may have overflowed into the one before, which adding mends."""
    plain, carries = (
        int.from_bytes(part.astype(">u4").tobytes())
        for part in (digits, digits >> DIGIT_BITS)
    )
    return ((plain + (carries << DIGIT_BITS) << RANGE_BITS) + low).to_bytes(
        4 * (len(digits) + 2)
    )


def _parse_block(block: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    checksum, alphabet_bytes = struct.unpack_from(BLOCK_HEADER_FORMAT, block)
    output_start = BLOCK_HEADER_BYTES + alphabet_bytes
    planes = np.frombuffer(
        zstandard.decompress(block[BLOCK_HEADER_BYTES:output_start]), np.uint8
    ).reshape(4, -1)
    alphabet = np.frombuffer(planes.T.tobytes(), "<u4").cumsum(dtype="<u4")
    return checksum, alphabet, np.frombuffer(block, ">u4", offset=output_start)
