"""Parsers for numbers, dates, flags and JSON in snapshot string columns. Malformed input yields null."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    concat,
    datediff,
    from_json,
    get,
    greatest,
    least,
    lit,
    map_keys,
    regexp_extract,
    regexp_substr,
    replace,
    when,
    xxhash64,
)

# Code points with the Unicode White_Space property. Spark's built-in `trim` removes only the ASCII space.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# Formats are validated before casting, because a cast alone would also accept '12d', 'NaN' or a bare year.
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+(?=(?:\.0*)?\z)"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

TENURE_AS_OF = date(2024, 12, 31)
DAYS_PER_YEAR = 365.25


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_double(text: Column) -> Column:
    """Parse a decimal number, returning null if it overflows a double."""
    number = regexp_extract(strip_whitespace(text), DECIMAL_PATTERN, 0).try_cast(
        "double"
    )
    # Avoid `nullif` and `regexp_substr`: in a filter, each would double the number of times the text is parsed.
    return get(array_remove(array_remove(array(number), math.inf), -math.inf), 0)


def parse_integer(text: Column) -> Column:
    """Parse an integer, accepting forms like `2.0`. Avoids casting through double so ids keep full precision."""
    return regexp_substr(strip_whitespace(text), lit(INTEGER_PATTERN)).try_cast(
        "bigint"
    )


def parse_as(text: Column, dtype: str) -> Column:
    """Parse `text` as the Spark type `dtype`."""
    if dtype == "double":
        return parse_double(text)
    return parse_integer(text) if dtype == "bigint" else text.try_cast(dtype)


def parse_price(text: Column) -> Column:
    """Parse a price such as `$1,250.00`."""
    return parse_double(replace(replace(text, lit("$")), lit(",")))


def parse_flag(text: Column) -> Column:
    """Return 1 for `t` or `true` (case-insensitive) and 0 for anything else, including null."""
    return when(text.cast("string").rlike(r"(?i)\A(?:t|true)\z"), 1).otherwise(0)


def parse_bathroom_count(text: Column) -> Column:
    """Return 0.5 if the text mentions a half bath, otherwise the first number in the text."""
    first_number = regexp_substr(text, lit(r"\d+(?:\.\d+)?")).try_cast("double")
    return when(text.rlike("(?i)half"), 0.5).otherwise(first_number)


def bathroom_shared(text: Column) -> Column:
    """Return 1 if the text contains `shared` (case-insensitive), otherwise 0."""
    return when(text.rlike("(?i)shared"), 1).otherwise(0)


def years_since(text: Column, as_of: date = TENURE_AS_OF) -> Column:
    """Return the years elapsed from a `yyyy-mm-dd` date to `as_of`, or 0 for dates after `as_of`."""
    start_date = regexp_substr(text.cast("string"), lit(DATE_PATTERN)).try_cast("date")
    return clip(datediff(lit(as_of), start_date), low=0) / DAYS_PER_YEAR


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip `value` to [low, high]. Preserves nulls, unlike `least` and `greatest` alone."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def parse_complete_json(
    text: Column, dtype: str, options: Mapping[str, str] | None = None
) -> Column:
    """Parse `text` as exactly one JSON value of type `dtype`, returning null if it is invalid or has trailing content.

    `from_json` ignores anything after the first value. To detect trailing content, the text is wrapped in an object
    whose next key must be a sentinel: the hash of the text. The text can't contain its own hash, so injecting a key or
    closing the object early fails the check.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit('[{"value":'), text, lit(',"'), sentinel, lit('":null}]'))
    objects = from_json(
        wrapped_json, f"array<map<string, {dtype}>>", dict(options or {})
    )
    valid_objects = F.filter(
        objects, lambda obj, i: (i == 0) & (get(map_keys(obj), 1) == sentinel)
    )
    return get(valid_objects, 0)["value"]
