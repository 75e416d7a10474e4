"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, the prefixes of two similar sets must share at least one shingle.

1. Shingles unique to one document cannot match. Documents whose prefix contains only such shingles are pruned.
2. Identical sets are deduplicated into one member, and members with the same prefix and size form a group.
3. Groups are partitioned into tiles of bounded size, co-locating similar groups. Oversized groups are split.
4. Each task processes a pair of tiles with overlapping prefixes. It filters group pairs by size and prefix, expands
   the candidate pairs into members, and verifies them against their full sets.
5. Tasks emit link counts and a spanning forest instead of every link, so output stays linear in the document count.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nightrate.functions.arrays import mix64
from nightrate.llm import exchange
from nightrate.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_contiguous_array,
)
from nightrate.llm.components import connected_components
from nightrate.llm.corpus import prepare_texts, stored
from nightrate.llm.shingles import ENTRY_DTYPE, find_shared_shingles
from nightrate.operators.joins import lookup_join
from nightrate.operators.ranking import with_range_partitioned_running_total

SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, prefix array<long>, shingles binary, sketch array<long>"
# Target shingles per tile. Each member counts as at least 128 shingles, which also limits the members per tile.
TILE_SHINGLES = 1 << 18
MEMBER_SHINGLES = 128


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking those whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per document with `n_shingles`, `component_id` (the minimum id in its connected component) and
    `n_links` (the number of linked documents, including exact duplicates). `tile_shingles` only affects task size.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than `width` words is one shingle.
    Null, empty and blank texts have no shingles or links. Rows with a null id are dropped, and rows that share an id
    are treated as one document. Empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle holds at least one word, and the threshold is above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    entries = find_shared_shingles(prepare_texts(documents), width)
    sets = exchange.map_buckets(
        entries,
        ENTRY_DTYPE,
        partial(_build_ordered_sets, min_similarity),
        SHINGLE_SET_SCHEMA,
    )
    # A set can only have an exact duplicate if all of its shingles are shared.
    is_all_shared = (octet_length("shingles") == 8 * col("n_shingles")) & (
        col("n_shingles") > 0
    )
    set_key = when(is_all_shared, sha2("shingles", 256)).otherwise(
        col("doc_id").cast("string")
    )
    sets = stored(sets.withColumn("set_key", set_key))

    members = stored(_assign_tiles(sets, tile_shingles))
    tile_pairs = _build_tile_pairs(_group_by_prefix(sets, members)).groupBy(
        "low", "high"
    )
    verified = tile_pairs.applyInArrow(
        lambda groups: _join_tiles(min_similarity, groups),
        "doc_id long, root long, links long",
    )
    verified = stored(verified)

    components = connected_components(
        verified.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    set_clusters = members.join(components, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    set_clusters = set_clusters.select(
        "set_key",
        coalesce("component", "doc_id").alias("component"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
    return lookup_join(
        sets.select("doc_id", "n_shingles", "set_key"), set_clusters, ["set_key"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def _build_ordered_sets(least: Fraction, entries: np.ndarray) -> pa.RecordBatch:
    """Build a SHINGLE_SET_SCHEMA row for each document in a bucket, given the similarity threshold `least`.

    `prefix`, `shingles` and `sketch` are empty if the prefix contains no shared shingle. `sketch` holds two MinHash
    values of the shingles from the last prefix element onward, which usually match for similar sets.
    """
    entries = entries[
        np.lexsort((entries["shingle"], entries["frequency"], entries["doc_id"]))
    ]
    values = entries["shingle"]
    doc_offsets = find_run_offsets(entries["doc_id"])
    doc_starts = doc_offsets[:-1]
    n_shared = np.diff(doc_offsets) - 1
    sizes = values[doc_starts]
    min_overlap = -(-sizes * least.numerator // least.denominator)
    n_prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    is_candidate = n_prefix > 0

    def slice_shingles(start: np.ndarray | int, lengths: np.ndarray) -> Ragged:
        return Ragged(
            values[concat_ranges(doc_starts + 1 + start, lengths * is_candidate)],
            lengths_to_offsets(lengths * is_candidate),
        )

    suffixes = slice_shingles(n_prefix - 1, min_overlap)
    minhashes = [
        np.minimum.reduceat(mix64(keys), suffixes.offsets[:-1][is_candidate])
        for keys in (suffixes.values, ~suffixes.values)
    ]
    return pa.record_batch(
        {
            "doc_id": entries["doc_id"][doc_starts],
            "n_shingles": sizes,
            "prefix": slice_shingles(0, n_prefix).to_lists(),
            "shingles": slice_shingles(0, n_shared).to_bytes(),
            "sketch": Ragged(
                np.column_stack(minhashes).ravel().view(np.int64),
                lengths_to_offsets(2 * is_candidate),
            ).to_lists(),
        }
    )


def _assign_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per distinct candidate set with its minimum document id, document count and tile."""
    weight = greatest("n_shingles", lit(MEMBER_SHINGLES)).alias("weight")
    candidates = sets.where(F.size("prefix") > 0)
    members = candidates.groupBy(
        "set_key", "sketch", xxhash64("prefix").alias("prefix_hash"), weight
    )
    members = members.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    running_totals = with_range_partitioned_running_total(
        members, [], ["sketch", "prefix_hash", "doc_id"], col("weight"), "through"
    )
    # Assign by the midpoint of the cumulative weight range so a very large set gets its own tile.
    tile = floor((col("through") - col("weight") / 2) / tile_shingles)
    return running_totals.select("set_key", "doc_id", "copies", tile.alias("tile"))


def _group_by_prefix(sets: DataFrame, members: DataFrame) -> DataFrame:
    tiled_sets = sets.where(F.size("prefix") > 0).join(
        members.drop("set_key").hint("shuffle_hash"), "doc_id"
    )
    member_list = collect_list(struct("doc_id", "copies", "shingles")).alias("members")
    return stored(
        tiled_sets.groupBy("tile", "n_shingles", "prefix").agg(
            F.min("doc_id").alias("group_id"), member_list
        )
    )


def _build_tile_pairs(groups: DataFrame) -> DataFrame:
    """Replicate each group once for its own tile and once for every other tile it shares a prefix shingle with."""
    postings = groups.select("tile", "group_id", explode("prefix").alias("shingle"))
    postings = postings.groupBy("shingle", "tile").agg(
        sort_array(collect_list("group_id")).alias("group_ids")
    )
    other_tiles = postings.select("shingle", col("tile").alias("other")).hint("merge")
    overlaps = postings.join(other_tiles, "shingle").where(col("tile") != col("other"))
    overlaps = overlaps.groupBy("tile", "other").agg(
        flatten(collect_set("group_ids")).alias("group_ids")
    )
    target_tiles = overlaps.select(
        explode(array_distinct("group_ids")).alias("group_id"), "other"
    )
    replicated = groups.join(target_tiles.hint("shuffle_hash"), "group_id").unionByName(
        groups.withColumn("other", col("tile"))
    )
    pair_key = F.least("tile", "other").alias("low"), greatest("tile", "other").alias(
        "high"
    )
    return replicated.select(*pair_key, "tile", "n_shingles", "prefix", "members")


class _BitSets:
    """Sets stored as bitmaps. Bits are assigned in order of first appearance, so each set spans few 64-bit words."""

    def __init__(self, sets: Ragged):
        bits, distinct = pd.factorize(sets.values)
        self._words = np.zeros((len(distinct) // 64 + 1, len(sets)), np.uint64)
        np.add.at(
            self._words.reshape(-1),
            (bits >> 6) * len(sets) + sets.rows(),
            1 << (bits & 63).astype(np.uint64),
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at index `probe` with each set indexed by `candidates`."""
        nonzero = np.flatnonzero(self._words[:, probe])[:, None]
        return np.bitwise_count(
            self._words[nonzero, candidates] & self._words[nonzero, probe]
        ).sum(axis=0, dtype=np.int64)


def _join_tiles(least: Fraction, groups: pa.Table) -> pa.Table:
    """Join two tiles, or self-join one. Return each linked member's link count and its local component's minimum id."""
    low = groups["low"][0].as_py()
    high = groups["high"][0].as_py()
    tiles = groups["tile"].to_numpy()
    group_sizes = groups["n_shingles"].to_numpy()
    member_lists = to_contiguous_array(groups["members"])
    doc_ids, copies, shingles = member_lists.flatten().flatten()
    members = Ragged(
        np.arange(len(doc_ids)),
        lengths_to_offsets(member_lists.value_lengths().to_numpy()),
    )
    prefixes = _BitSets(Ragged.from_lists(groups["prefix"]))
    sets = _BitSets(Ragged.from_bytes(shingles, np.int64))
    sizes = group_sizes[members.rows()]
    copies = copies.to_numpy()
    roots = doc_ids.to_numpy().copy()
    link_counts = np.zeros(len(doc_ids), np.int64)

    def meets_threshold(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator * least.denominator >= denominator * least.numerator

    high_groups = np.flatnonzero(tiles == high)
    for group in np.flatnonzero(tiles == low):
        size = group_sizes[group]
        other_groups = high_groups[group:] if low == high else high_groups
        other_groups = other_groups[
            meets_threshold(group_sizes[other_groups], size)
            & meets_threshold(size, group_sizes[other_groups])
        ]
        candidates = members.take(
            other_groups[prefixes.overlaps(group, other_groups) > 0]
        ).values
        for member in members[group]:
            neighbors = candidates[candidates > member] if low == high else candidates
            overlaps = sets.overlaps(member, neighbors)
            neighbors = neighbors[
                meets_threshold(overlaps, sizes[member] + sizes[neighbors] - overlaps)
            ]
            link_counts[member] += copies[neighbors].sum()
            link_counts[neighbors] += copies[member]
            if (roots[neighbors] != roots[member]).any():
                roots_to_merge = roots[np.append(neighbors, member)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": doc_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
