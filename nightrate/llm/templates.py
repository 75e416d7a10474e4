"""Texts as templates, in which numbers, names and units are typed slots, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.functions.arrays import mix64
from nightrate.llm.arrays import Ragged, lengths_to_offsets
from nightrate.llm.words import (
    hash_spans,
    split_terms,
    hash_windows,
    find_window_starts,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion. They may take a plural s.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre cup pint quart gallon second minute hour
    day week month year sec min hr mph kph cent dollar euro yen usd eur percent degree
""".split()
# English words that often start a sentence, and so are capitalised without being names.
SENTENCE_STARTERS = """
    a after all an and as at before but by each every for from he her his how i if in it its of on she so that the their
    then there these they this to we what when where which while who why with you
""".split()


@dataclass(frozen=True)
class TokenTemplates:
    """The tokens of some texts: for each its kind, and as its value a hash of its lower-cased spelling.

    Tokens are runs of letters and digits. A number is digits or number words, however many follow each other, so
    `1,250.50` and `twenty-five` are one token each. A unit follows a number. A name is a run of capitalised words.
    """

    values: Ragged
    kinds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window starts and its hash, which sees only the kinds of slots.

        At least half of a window must be literal words, or tables of figures and lists of names would all match.
        """
        is_literal = self.kinds == LITERAL
        starts = find_window_starts(self.values, width)
        literals_before = lengths_to_offsets(is_literal)
        starts = starts[
            2 * (literals_before[starts + width] - literals_before[starts]) >= width
        ]
        symbols = np.where(
            is_literal, self.values.values, mix64(np.arange(NAME + 1))[self.kinds]
        )
        return starts, mix64(hash_windows(symbols, width)[starts])


def parse_templates(
    texts: pa.Array,
) -> tuple[TokenTemplates, TokenTemplates, TokenTemplates]:
    """Three readings of the texts: with names as slots, with names as literal words, and with every token literal.

    Names are known by their capitals, so it takes the second reading to find a copy whose case was changed. The third
    joins no runs and has all its windows, so it finds a word-for-word copy however many numbers or names that holds.
    """
    words = split_terms(texts)
    codes, distinct = pd.factorize(words.hashes().values)
    example = np.empty(len(distinct), np.int64)
    example[codes] = np.arange(len(codes))
    spelled = words.strings(example)
    lowered = pc.utf8_lower(spelled)
    tests = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(spelled), pc.is_in(lowered, pa.array(NUMBER_WORDS))
        ),
        UNIT: pc.is_in(
            lowered,
            pa.array([unit + ending for unit in UNIT_WORDS for ending in ("", "s")]),
        ),
        NAME: pc.and_not(
            pc.utf8_is_title(spelled), pc.is_in(lowered, pa.array(SENTENCE_STARTERS))
        ),
    }
    kinds = np.select(
        [test.to_numpy(zero_copy_only=False) for test in tests.values()],
        list(tests),
        LITERAL,
    )
    # Upper-casing turns a sharp s into two letters, so it has to compare equal to them.
    folded = Ragged.from_bytes(pc.replace_substring(lowered, "ß", "ss"))
    values = Ragged(
        hash_spans(folded.values, folded.offsets[:-1], folded.lengths())[codes],
        words.offsets,
    )
    kinds = kinds.astype(np.uint8)[codes]
    kinds[(kinds == UNIT) & (_previous_token_kinds(kinds, words.offsets) != NUMBER)] = (
        LITERAL
    )
    nameless = np.where(kinds == NAME, np.uint8(LITERAL), kinds)
    return (
        _merge_adjacent_slots(values, kinds),
        _merge_adjacent_slots(values, nameless),
        TokenTemplates(values, np.full_like(kinds, LITERAL)),
    )


def _previous_token_kinds(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The kind of the token before each one in its text."""
    previous = np.insert(kinds, 0, LITERAL)
    previous[offsets] = LITERAL
    return previous[:-1]


def _merge_adjacent_slots(values: Ragged, kinds: np.ndarray) -> TokenTemplates:
    """Make one slot of consecutive slots of the same kind."""
    continues = (kinds != LITERAL) & (
        kinds == _previous_token_kinds(kinds, values.offsets)
    )
    firsts = np.flatnonzero(~continues)
    later = np.flatnonzero(continues)
    joined = values.values[firsts]
    owners = later - np.arange(1, len(later) + 1)
    np.add.at(
        joined,
        owners,
        mix64(values.values[later] + (later - firsts[owners]).astype(np.uint64)),
    )
    return TokenTemplates(
        Ragged(joined, np.searchsorted(firsts, values.offsets)), kinds[firsts]
    )
