"""Synthetic text helpers and edge-case rows that every operator must handle."""

import random
import re

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "pa", "do", "gi")


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "x"),
    (9004, "É\u00a0é \x00 日本語 😀 <|endoftext|> e\u0301\u2003 ß"),
    (2**62, random_text(9005, 30_000)),
    (9006, random_text(9006, 60)),
    (9006, random_text(9006, 60)),
    (9007, "the later text"),
    (9007, "the earlier text"),
    (9007, None),
    (None, random_text(9008, 60)),
]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its first non-null text in sort order, or "" if it has none, as the operators do."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or ""), reverse=True
    )
    return {doc_id: text or "" for doc_id, text in sorted_rows if doc_id is not None}
