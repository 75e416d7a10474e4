"""PII detection and redaction using regex rules supplemented by a character-level BiLSTM-CRF.

The model trains on texts with labelled spans of any entity type. If no labels are available, `label_by_patterns`
generates weak labels from the corpus and adds obfuscated copies, so the model learns to detect what the regexes miss.

Texts of any length are split into overlapping windows, which are decoded independently. Overlaps are then resolved
per document by keeping the set of non-overlapping spans with the highest total score.
"""

import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, get, isnotnull, when

from nightrate.llm import lstm_crf
from nightrate.llm.corpus import (
    Shared,
    prepare_texts,
    map_chunks,
    map_texts,
    sanitize_text,
    sample_by_id,
    repartition_texts,
    stored,
)
from nightrate.llm.lstm_crf import OUTSIDE, PADDING, Network, encode_characters
from nightrate.llm.pii_patterns import (
    COMBINED_PATTERN,
    PLAUSIBILITY_CHECKS,
    OBFUSCATIONS,
    RULES,
    SIGNS,
    Span,
    pattern_spans,
    obfuscate_spans,
)
from nightrate.operators.sampling import sample_rows

LABELS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
WINDOW, OVERLAP = 512, 64
WINDOWS_PER_BATCH = 256
TRAINING_WINDOW = 80
# Minimum log-likelihood ratio (natural log) of a predicted span versus no span at that position.
MIN_GAIN = 2.0


def label_by_patterns(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Build (text, spans) training data from a deterministic sample of at most `max_documents`.

    Spans come from the regex rules. Each text with a match is augmented with one copy per obfuscation variant.
    """
    n_variants = min(map(len, OBFUSCATIONS.values()))

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = list(zip(batch["text"].to_pylist(), _find_pattern_spans(batch["text"])))
        rows += [
            obfuscate_spans(text, spans, variant)
            for text, spans in rows
            if spans
            for variant in range(n_variants)
        ]
        return _build_labelled_batch(rows)

    texts_df = prepare_texts(documents)
    sample_df = texts_df.join(
        broadcast(sample_by_id(texts_df.select("doc_id"), max_documents)), "doc_id"
    )
    # Materialize the sample to avoid a second Python worker per task when the next step also runs in Python.
    return stored(
        map_chunks(sample_df, label_batch, f"text string, spans {LABELS_SCHEMA}")
    )


@dataclass(frozen=True)
class PiiTagger:
    """A PII tagging network and its entity types. If `kinds` is empty, only the regex rules apply.

    Output depends only on the text: every row gets a result regardless of its id or other columns, and duplicate
    texts get identical results.
    """

    kinds: list[str]
    network: Network

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        windows_per_kind: int = 1000,
        steps: int = 600,
        seed: int = 0,
    ) -> "PiiTagger":
        """Train on `text` and its `spans` (kind, start, end), using at most `windows_per_kind` windows per entity type.

        Windows without spans are sampled up to the same limit. Null texts and null span lists are treated as empty.
        """

        def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            return _build_labelled_batch(
                [
                    window
                    for text, spans in rows
                    for window in _sample_training_windows(text, spans or [])
                ]
            )

        labelled_df = labelled_df.select(sanitize_text("text").alias("text"), "spans")
        windows_df = map_chunks(
            labelled_df, extract_windows, f"text string, spans {LABELS_SCHEMA}"
        ).withColumn("kind", get("spans.kind", 0))
        samples = sample_rows(
            stored(windows_df.distinct()),
            ["text", "spans"],
            windows_per_kind,
            by=["kind"],
        )
        samples = sorted((row.text, row.spans) for row in samples.collect())

        kinds = sorted({span.kind for _, spans in samples for span in spans})
        symbols = np.full((TRAINING_WINDOW, len(samples)), PADDING, np.uint8)
        tags = np.full(symbols.shape, OUTSIDE)
        for window_idx, (text, spans) in enumerate(samples):
            symbols[: len(text), window_idx] = encode_characters(text)
            for kind, start, end in spans:
                if not tags[max(start, 0) : end, window_idx].any():
                    positions = np.arange(max(start, 0), min(end, len(text)))
                    tags[positions, window_idx] = (
                        2 * kinds.index(kind) + 1 + (positions > start)
                    )
        return cls(
            kinds,
            lstm_crf.train(symbols, tags, len(kinds), steps if kinds else 0, seed),
        )

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in a text as (kind, start, end, by_pattern), or an empty array if the text is null.

        Offsets are in code points. All regex matches are kept, and model predictions are added if they don't overlap
        a match. Spans are sorted by entity type (`pii_patterns.RULES` order, then by name) and then by start offset.
        """
        shared_tagger = Shared(self)
        arrow_type = pa.list_(pa.struct([*SPAN_FIELDS, ("by_pattern", pa.bool_())]))
        return map_texts(
            lambda texts: pa.array(shared_tagger.get()._find(texts), arrow_type),
            FINDINGS_SCHEMA,
            text,
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as `<EMAIL>`."""
        shared_tagger = Shared(self)

        def redact(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_redact, texts.to_pylist(), shared_tagger.get()._find(texts)),
                pa.string(),
            )

        return when(isnotnull(text), map_texts(redact, "string", text))

    def find(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` for every row. Empty input produces an empty DataFrame."""
        return repartition_texts(documents.select("doc_id", "text")).select(
            "doc_id", self.spans("text").alias("spans")
        )

    def _find(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        strings = texts.to_pylist()
        regex_spans = _find_pattern_spans(texts)
        candidates_by_row = defaultdict(list)
        for row_idx, span, gain in self._window_spans(strings) if self.kinds else ():
            if gain >= MIN_GAIN and PLAUSIBILITY_CHECKS.get(span.kind, bool)(
                strings[row_idx][span.start : span.end]
            ):
                candidates_by_row[row_idx].append((span, gain))
        findings = [[(*span, True) for span in spans] for spans in regex_spans]
        kind_order = [*RULES, *self.kinds]
        for row_idx, candidates in candidates_by_row.items():
            is_covered = np.zeros(len(strings[row_idx]), bool)
            for _, start, end in regex_spans[row_idx]:
                is_covered[start:end] = True
            model_spans = resolve_overlapping_spans(
                [
                    (span, gain)
                    for span, gain in candidates
                    if not is_covered[span.start : span.end].any()
                ]
            )
            findings[row_idx] += [(*span, False) for span in model_spans]
            findings[row_idx].sort(
                key=lambda finding: (kind_order.index(finding[0]), finding[1])
            )
        return findings

    def _window_spans(self, texts: list[str]) -> Iterator[tuple[int, Span, float]]:
        """Yield (row index, span, gain) for each span in the best tag sequence of each window."""
        candidate_windows = self._promising_windows(texts)
        while batch := list(islice(candidate_windows, WINDOWS_PER_BATCH)):
            row_indices, offsets, emissions = zip(*batch)
            padded = np.stack(
                [
                    np.pad(scores, [(0, WINDOW - len(scores)), (0, 0)])
                    for scores in emissions
                ],
                axis=2,
            )
            tags, gains = self.network.decode(
                padded, np.array([len(scores) for scores in emissions])
            )
            for row_idx, offset, path, path_gains in zip(
                row_indices, offsets, tags.T, gains.T
            ):
                is_continuation = np.concatenate(
                    [[False], (path[1:] != OUTSIDE) & (path[1:] % 2 == 0), [False]]
                )
                starts, inclusive_ends = (
                    np.flatnonzero((path != OUTSIDE) & ~mask)
                    for mask in (is_continuation[:-1], is_continuation[1:])
                )
                for start, end in zip(starts.tolist(), (inclusive_ends + 1).tolist()):
                    span = Span(
                        self.kinds[(path[start] - 1) // 2], offset + start, offset + end
                    )
                    yield row_idx, span, float(path_gains[start:end].sum())

    def _promising_windows(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Score windows batched by length, yielding (row index, offset, emissions) for those that may contain a span."""
        sorted_windows = sorted(
            self._plausible_windows(texts), key=lambda window: -len(window[2])
        )
        for batch_start in range(0, len(sorted_windows), WINDOWS_PER_BATCH):
            batch = sorted_windows[batch_start : batch_start + WINDOWS_PER_BATCH]
            symbols = np.full((len(batch[0][2]), len(batch)), PADDING, np.uint8)
            for window_idx, (_, _, content) in enumerate(batch):
                symbols[: len(content), window_idx] = encode_characters(content)
            emissions = self.network.emissions(symbols)
            for window_idx in np.flatnonzero(
                self.network.best_gains(emissions) >= MIN_GAIN
            ):
                row_idx, offset, content = batch[window_idx]
                yield row_idx, offset, emissions[: len(content), :, window_idx].copy()

    def _plausible_windows(self, texts: list[str]) -> Iterator[tuple[int, int, str]]:
        """Return (row index, offset, content) per window, skipping those where no span could pass a plausibility check.

        An entity type with no prefilter in `SIGNS` can occur anywhere, so no windows are skipped if the tagger has one.
        """
        windows = [
            (row_idx, offset, text[offset : offset + WINDOW])
            for row_idx, text in enumerate(texts)
            if text
            for offset in range(0, max(len(text) - OVERLAP, 1), WINDOW - OVERLAP)
        ]
        prefilter_pattern = "|".join(SIGNS.get(kind, "") for kind in self.kinds)
        contents = pa.array([content for _, _, content in windows], pa.string())
        return compress(
            windows, pc.match_substring_regex(contents, prefilter_pattern).to_pylist()
        )


def resolve_overlapping_spans(candidates: list[tuple[Span, float]]) -> list[Span]:
    """Select the non-overlapping spans with the highest total gain using weighted interval scheduling."""
    candidates = sorted(candidates, key=lambda candidate: (candidate[0].end, candidate))
    ends = [span.end for span, _ in candidates]
    best_gains = [0.0]
    for span, gain in candidates:
        best_gains.append(
            max(best_gains[-1], best_gains[bisect_right(ends, span.start)] + gain)
        )
    selected, n_remaining = [], len(candidates)
    while n_remaining:
        if best_gains[n_remaining] == best_gains[n_remaining - 1]:
            n_remaining -= 1
        else:
            selected.append(candidates[n_remaining - 1][0])
            n_remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Find the regex spans in each text, prefiltering texts and then rules with Arrow's much cheaper regex engine."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, COMBINED_PATTERN))
    candidates = texts.take(row_indices)
    spans_by_row = [[] for _ in range(len(texts))]
    rule_masks = [
        pc.match_substring_regex(candidates, rule.pattern).to_pylist()
        for rule in RULES.values()
    ]
    for row_idx, text, *may_match in zip(
        row_indices.to_pylist(), candidates, *rule_masks
    ):
        spans_by_row[row_idx] = pattern_spans(text.as_py(), compress(RULES, may_match))
    return spans_by_row


def _build_labelled_batch(rows: list[tuple[str, list[Span]]]) -> pa.RecordBatch:
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(pa.struct(SPAN_FIELDS))})
    return pa.record_batch(
        [[text for text, _ in rows], [spans for _, spans in rows]], schema=schema
    )


def _sample_training_windows(
    text: str, labels: list[dict]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield a window around each span, one at a hash-derived offset, and one around the next digit from that offset."""
    spans = sorted(
        (Span(label["kind"], label["start"], label["end"]) for label in labels),
        key=lambda span: span.start,
    )
    starts = [span.start for span in spans]
    max_span_length = max((span.end - span.start for span in spans), default=0)
    text_hash = zlib.crc32(text.encode())
    sample_offset = text_hash % (len(text) + 1)
    digit_match = re.compile("[0-9]").search(text, sample_offset)
    for start, end in (
        [span[1:] for span in spans]
        + [(sample_offset, sample_offset)]
        + ([digit_match.span()] if digit_match else [])
    ):
        window_start = max(
            start - (text_hash + start) % max(TRAINING_WINDOW - (end - start), 1), 0
        )
        window_end = window_start + TRAINING_WINDOW
        candidates = spans[
            bisect_right(starts, window_start - max_span_length) : bisect_right(
                starts, window_end - 1
            )
        ]
        overlapping = [span for span in candidates if span.end > window_start]
        yield text[window_start:window_end], [
            Span(span.kind, span.start - window_start, span.end - window_start)
            for span in overlapping
        ]


def _redact(text: str, findings: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
