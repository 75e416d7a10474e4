"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Items and documents are parsed into templates (see `templates`), and their token windows are joined by hash. Matches
between an item and a document at the same offset form an alignment. It is valid only if its slots map consistently:
each item value must map to a single document value, and distinct names must remain distinct.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    zip_with,
)

from nightrate.llm.arrays import Ragged, lengths_to_offsets, to_struct_array
from nightrate.llm.corpus import (
    Batches,
    Shared,
    prepare_texts,
    sanitize_text,
    stored,
    stream_chunks,
)
from nightrate.llm.templates import LITERAL, NAME, TokenTemplates, parse_templates
from nightrate.operators.joins import lookup_join

WINDOW_SCHEMA = (
    "id long, reading int, window long, place long, width long, n_tokens long, n_covered long, "
    "slots array<struct<kind: int, value: long>>"
)
# Tasks prefilter windows with a Bloom filter of the benchmark windows: one 64-bit word per window, up to 32 MB.
MAX_BITMAP_WORDS = 1 << 22


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per document and item (`item_id`, `text`) matching on at least `min_tokens` tokens or in full.

    Reports `matched_tokens`, the fraction of the item matched as `coverage`, and a `reparameterised` flag. Only runs
    of at least `window` tokens count; shorter items must match in full. Case and punctuation are ignored.

    Verbatim copies are detected regardless of token type. If values were changed, only windows with at least 50%
    literal words can match; if these cover fewer than `min_tokens` of an item, every covered token must match.

    Null and empty texts never match. Items under `shortest_item` tokens are skipped, since they could match by
    chance. Items are deduplicated by text, keeping the lowest id. Documents with a null id are dropped, and the
    rest are deduplicated by id. The result is empty if either input is empty.
    """
    items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("id")
    )
    widths = range(min(shortest_item, window), window + 1)
    item_windows = _extract_windows(
        items, widths, lambda hashes: np.ones(len(hashes), bool)
    )
    item_windows = stored(
        item_windows.filter(col("width") == least("n_tokens", lit(window)))
    )

    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    doc_windows = _extract_windows(
        prepare_texts(documents).withColumnRenamed("doc_id", "id"),
        widths,
        _build_bloom_filter(item_windows),
    )
    doc_windows = doc_windows.select(
        col("id").alias("doc_id"),
        "reading",
        "window",
        struct("place", "slots").alias("found"),
    )
    matches = lookup_join(
        stored(doc_windows),
        item_windows.withColumnRenamed("id", "item_id"),
        ["reading", "window"],
        "inner",
    )

    candidates = _find_consistent_alignments(matches).groupBy(
        "doc_id", "item_id", "reading", "n_tokens", "n_covered"
    )
    n_matched = size(array_distinct(flatten(collect_set("covered")))).cast("long")
    candidates = candidates.agg(
        n_matched.alias("matched_tokens"), bool_or("changed").alias("reparameterised")
    )
    candidates = candidates.filter(
        col("matched_tokens") >= least("n_covered", lit(min_tokens))
    )
    coverage = (col("matched_tokens") / col("n_tokens")).alias("coverage")
    match_stats = struct(coverage, "matched_tokens", "reparameterised")
    best_matches = candidates.groupBy("doc_id", "item_id").agg(
        F.max(match_stats).alias("best")
    )
    return best_matches.select(
        "doc_id",
        "item_id",
        "best.matched_tokens",
        "best.coverage",
        "best.reparameterised",
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Aggregate `find_leaks` per document: `contaminated`, `n_items`, `n_reparameterised` and maximum `coverage`."""
    leaks = find_leaks(documents, benchmark, **options).groupBy("doc_id")
    leaks = leaks.agg(
        count("*").alias("n_items"),
        count_if("reparameterised").alias("n_reparameterised"),
        F.max("coverage").alias("coverage"),
    )
    flagged = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks, "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *leaks.columns[1:]
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract windows passing `hash_filter` from each parse of (id, text). `n_covered` counts the tokens they cover."""

    def generate_windows(chunks: Batches) -> Batches:
        for chunk in chunks:
            for (parse_index, templates), width in product(
                enumerate(parse_templates(chunk["text"])), widths
            ):
                starts, hashes = templates.windows(width)
                mask = hash_filter(hashes)
                yield _build_window_batch(
                    chunk["id"],
                    parse_index,
                    templates,
                    starts[mask],
                    hashes[mask],
                    width,
                )

    return stream_chunks(texts, generate_windows, WINDOW_SCHEMA)


def _build_window_batch(
    ids: pa.Array,
    parse_index: int,
    templates: TokenTemplates,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    tokens = templates.values
    token_indices = starts[:, None] + np.arange(width)
    rows = np.searchsorted(tokens.offsets, starts, side="right") - 1
    is_slot = templates.kinds[token_indices] != LITERAL
    slot_indices = token_indices[is_slot]
    newly_covered = np.minimum(np.diff(starts, prepend=-width), width)
    slots = to_struct_array(
        kind=templates.kinds[slot_indices].astype(np.int32),
        value=tokens.values[slot_indices].view(np.int64),
    )
    return pa.record_batch(
        {
            "id": ids.take(rows),
            "reading": np.full(len(rows), parse_index, np.int32),
            "window": hashes.view(np.int64),
            "place": starts - tokens.offsets[rows],
            "width": np.full(len(rows), width),
            "n_tokens": tokens.lengths()[rows],
            "n_covered": np.bincount(rows, newly_covered).astype(np.int64)[rows],
            "slots": Ragged(slots, lengths_to_offsets(is_slot.sum(axis=1))).to_lists(),
        }
    )


def _build_bloom_filter(item_windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Bloom filter membership test for the hashes in `item_windows`. Each hash sets four bits of one word."""
    n_words = min(1 << (4 * item_windows.count()).bit_length(), MAX_BITMAP_WORDS)
    shifts = (40, 46, 52, 58)
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in shifts
        )
    )
    word_masks = (
        item_windows.groupBy(pmod("window", lit(n_words)).alias("word"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.uint64)
    bitmap[word_masks["word"].to_numpy()] = (
        word_masks["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = Shared(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        words = broadcast_bitmap.get()[hashes.view(np.int64) & n_words - 1]
        is_set = np.ones(len(hashes), np.uint64)
        for shift in shifts:
            is_set &= words >> (hashes >> shift & 63)
        return is_set.astype(bool)

    return might_contain


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return consistent alignments with the item token positions `covered` and whether any slot value `changed`."""

    def collect_union(arrays: Column) -> Column:
        return array_sort(array_distinct(flatten(collect_list(arrays))))

    def has_no_duplicates(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    slot_pairs = zip_with(
        "slots",
        "found.slots",
        lambda old, new: struct(old.alias("given"), new.alias("found")),
    )
    covered_positions = sequence("place", col("place") + col("width") - 1)
    offset = (col("found.place") - col("place")).alias("shift")
    alignments = matches.groupBy(
        "doc_id", "item_id", "reading", "n_tokens", "n_covered", offset
    )
    alignments = alignments.agg(
        collect_union(slot_pairs).alias("pairs"),
        collect_union(covered_positions).alias("covered"),
    )
    name_slots = F.filter("pairs.found", lambda slot: slot["kind"] == NAME)
    consistent = alignments.filter(
        has_no_duplicates(col("pairs.given")) & has_no_duplicates(name_slots)
    )
    return consistent.withColumn("changed", col("pairs.given") != col("pairs.found"))
