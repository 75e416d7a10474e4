"""Regex and checksum rules for detecting PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


class PatternRule(NamedTuple):
    """A regex, a validator for its matches, and the leading characters to skip after a failed match.

    If the pattern fails at the start of a run of `lead` characters, it fails at every position in that run. Skipping
    the run keeps the search time linear.
    """

    pattern: str
    accepts: Callable[[str], bool]
    lead: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        """Return the leftmost, non-overlapping matches that pass validation."""
        # Adding an alternation makes `re` try every position instead of jumping to those where a match can start.
        skip_branch = f"|{self.lead}+" if self.lead else ""
        return (
            match
            for match in re.finditer(f"({self.pattern}){skip_branch}", text)
            if match[1] and self.accepts(match[1])
        )


def extract_digits(value: str) -> str:
    """Strip everything except ASCII digits from a value."""
    return re.sub("[^0-9]", "", value)


def is_ip(value: str) -> bool:
    """Check whether a value contains exactly four numbers, each at most 255."""
    octets = re.findall("0*([0-9]+)", value)
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def is_card(value: str, min_digits: int = 16) -> bool:
    """Check whether a value has a valid digit count for a payment card and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return min_digits <= len(digits) <= 19 and checksum % 10 == 0


def is_phone(value: str) -> bool:
    """Check whether a value has a valid digit count for a phone number."""
    return 8 <= len(extract_digits(value)) <= 15


RULES = {
    "email": PatternRule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": PatternRule(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", is_ip, "[0-9]"),
    "card": PatternRule(r"[0-9](?:[ -]?[0-9])+", is_card),
    "phone": PatternRule(r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
}
# Prefilter: a text that doesn't match this pattern can't match any rule.
COMBINED_PATTERN = "|".join(rule.pattern for rule in RULES.values())

# Common obfuscations that evade each entity type's regex, as (pattern, replacement) pairs.
OBFUSCATIONS = {
    "email": [("@", " [at] "), ("@", "(at)"), ("@", " @ ")],
    "ip": [(r"\.", "[.]"), (r"\.", "(.)"), (r"\.", " . ")],
    "card": [
        (r"([0-9]{4})[ -]?(?=[0-9])", rf"\1{separator}")
        for separator in (".", " - ", "/")
    ],
    "phone": [
        (r"^\+[0-9]{1,3}[ .-]", ""),
        (r"^\+[0-9]{1,3}[ .-]\(?([0-9]+)\)?[ .-]?", r"\1-"),
        (r"^\+", "00"),
    ],
}
# Checks that a value of each entity type passes even when obfuscated. Used to validate model-only spans.
PLAUSIBILITY_CHECKS = {
    "email": lambda value: bool(
        re.search(r"\w\W{0,2}(@|[(\[{]at[)\]}])\W?[\w-]+\.\w", value, re.IGNORECASE)
    ),
    "ip": is_ip,
    "card": lambda value: is_card(value, min_digits=13),
    "phone": is_phone,
}
# Prefilters that match every value passing PLAUSIBILITY_CHECKS: an "at", four numbers, 13 digits or 8 digits.
SIGNS = {
    "email": r"@|[(\[{][Aa][Tt][)\]}]",
    "ip": r"[0-9](?:[^0-9]+[0-9]+){3}",
    "card": r"[0-9](?:[^0-9]*[0-9]){12}",
    "phone": r"[0-9](?:[^0-9]*[0-9]){7}",
}


def pattern_spans(text: str, kinds: Iterable[str] = tuple(RULES)) -> list[Span]:
    """Return the spans matched by the rules for `kinds`, ordered by entity type and then by start offset."""
    return [
        Span(kind, *match.span())
        for kind in kinds
        for match in RULES[kind].matches(text)
    ]


def obfuscate_spans(
    text: str, spans: list[Span], variant: int
) -> tuple[str, list[Span]]:
    """Apply one OBFUSCATIONS variant and return the new text and spans. Spans overlapping an earlier one are dropped."""
    obfuscated, adjusted_spans, cursor = "", [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            value = re.sub(*OBFUSCATIONS[kind][variant], text[start:end])
            obfuscated += text[cursor:start] + value
            adjusted_spans.append(
                Span(kind, len(obfuscated) - len(value), len(obfuscated))
            )
            cursor = end
    return obfuscated + text[cursor:], adjusted_spans
