"""Text scoring with prediction by partial matching (PPM), using escape method C and exclusion (Moffat, 1990).

Each byte is predicted from its longest previously seen context. In a context with `total` observations of `distinct`
byte values, a byte has probability count / (total + distinct). The remaining mass escapes to the next shorter context,
which excludes the bytes seen in the longer one. Below the empty context, all remaining bytes are equally likely.

A text's symbols are its UTF-8 bytes, with ASCII letters lowercased, followed by an end-of-text marker.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from nightrate.llm.arrays import Ragged, lengths_to_offsets
from nightrate.llm.corpus import prepare_texts, map_texts
from nightrate.llm.key_totals import MAX_BROADCAST_KEYS, count_keys, sum_over_keys

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY_SYMBOL = 0xFF
N_SYMBOLS = 256
# Depth at which the trie is split into subtrees. The top has at most 256^2 counts, and each subtree at most 256^3.
SUBTREE_DEPTH = 2
MAX_ORDER = 4
LEAVES_PER_TASK = 100_000


@dataclass(frozen=True)
class PpmModel:
    """A pretrained trie of byte contexts, stored as a DataFrame because it grows with the corpus.

    Each trie edge is an integer key: the lowest byte is the symbol and the higher bytes are the context, most recent
    first. Dropping the highest byte gives the parent. `leaves` holds the edge counts of the deepest level, from which
    all other levels are aggregated, and `top` holds those of the level above the subtrees.

    A null or empty text consists of only the end-of-text marker. Rows with a null id are dropped, and rows with the
    same id are treated as one document. A model fitted on no documents assigns each symbol probability 1/256.
    """

    order: int
    leaves: DataFrame
    top: pd.Series

    @classmethod
    def fit(cls, documents: DataFrame, order: int = MAX_ORDER) -> "PpmModel":
        """Count the symbols in `documents` by their preceding context of `order` bytes."""
        if not SUBTREE_DEPTH <= order <= MAX_ORDER:
            raise ValueError(f"The order is from {SUBTREE_DEPTH} to {MAX_ORDER}.")
        leaf_counts_df = count_keys(
            prepare_texts(documents), partial(_extract_edge_keys, order)
        )
        top_counts_df = leaf_counts_df.groupBy(
            (col("key") % N_SYMBOLS**SUBTREE_DEPTH).alias("key")
        ).agg(F.sum("count").alias("count"))
        return cls(order, leaf_counts_df, _index_counts_by_key(top_counts_df.toArrow()))

    def score(
        self, documents: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return `n_symbols`, `log10_probability` and the code length in `bits_per_symbol` for each document."""
        extract_keys = partial(_extract_edge_keys, self.order)
        totals_df = sum_over_keys(
            prepare_texts(documents),
            extract_keys,
            self.leaves,
            self._price,
            broadcast_keys,
        )
        bits_per_symbol = (
            -col("log10_probability") * math.log2(10) / col("n_keys")
        ).alias("bits_per_symbol")
        return totals_df.select(
            "doc_id",
            col("n_keys").alias("n_symbols"),
            "log10_probability",
            bits_per_symbol,
        )

    def _price(self, query_keys_df: DataFrame) -> DataFrame:
        """Compute the log10 probability of each symbol in its context, co-partitioning keys with their subtrees."""
        order, top_counts = self.order, self.top

        def score_group(group: pa.Table) -> pa.Table:
            keys = group.filter(pc.is_null(group["count"]))["key"].to_numpy()
            return pa.table(
                {
                    "key": keys,
                    "log10_probability": _score_with_backoff(
                        keys, _index_counts_by_key(group.drop_null()), top_counts, order
                    ),
                }
            )

        subtree_id = shiftright("key", 8) % N_SYMBOLS**SUBTREE_DEPTH
        task_id = pmod(
            xxhash64(subtree_id), lit(self.leaves.count() // LEAVES_PER_TASK + 1)
        )
        combined_df = self.leaves.unionByName(
            query_keys_df, allowMissingColumns=True
        ).withColumn("task", task_id)
        return combined_df.groupBy("task").applyInArrow(
            score_group, "key long, log10_probability double"
        )


def adaptive_log10_probability(text: Column | str, order: int = MAX_ORDER) -> Column:
    """Return a text's log10 probability under an adaptive model that starts empty and updates after each byte.

    No training is required, and repetitive texts score highest. Null is treated as empty. Bytes are processed one at a
    time, so this is much slower than scoring with a PpmModel.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _score_adaptive(data.lower(), order)
                for data in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return map_texts(score_batch, "double", text)


def _extract_edge_keys(order: int, texts: pa.Array) -> Ragged:
    """Return the leaf-level edge key for every symbol in each text."""
    text_bytes = Ragged.from_bytes(pc.ascii_lower(texts))
    symbols = Ragged(
        np.insert(text_bytes.values, text_bytes.offsets[1:], BOUNDARY_SYMBOL),
        lengths_to_offsets(text_bytes.lengths() + 1),
    )
    edges = np.zeros((len(symbols.values), 8), np.uint8)
    shifted = symbols.values
    for depth in range(order + 1):
        edges[:, depth] = shifted
        shifted = np.roll(shifted, 1)
        shifted[symbols.offsets[:-1]] = BOUNDARY_SYMBOL
    return Ragged(edges.view("<i8").ravel(), symbols.offsets)


def _index_counts_by_key(counts: pa.Table) -> pd.Series:
    return pd.Series(counts["count"].to_numpy(), counts["key"].to_numpy())


def _score_with_backoff(
    query_keys: np.ndarray, leaf_counts: pd.Series, top_counts: pd.Series, order: int
) -> np.ndarray:
    """Compute each key's log10 probability, backing off to shorter contexts until its symbol is found."""

    def get_ancestors(edges: np.ndarray, depth: int) -> np.ndarray:
        return edges % N_SYMBOLS ** (depth + 1)

    def sum_by_key(
        keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
    ) -> np.ndarray:
        return (
            pd.Series(values)
            .groupby(keys)
            .sum()
            .reindex(lookup_keys, fill_value=0)
            .to_numpy()
        )

    log10_probability = np.zeros(len(query_keys))
    is_escaping = np.ones(len(query_keys), bool)
    child_edges = np.empty(0, np.int64)
    for depth in range(order, -1, -1):
        source_counts = leaf_counts if depth >= SUBTREE_DEPTH else top_counts
        level_counts = source_counts.groupby(
            get_ancestors(source_counts.index.to_numpy(), depth)
        ).sum()
        edges, counts, lookup_keys = (
            level_counts.index.to_numpy(),
            level_counts.to_numpy(),
            get_ancestors(query_keys, depth),
        )
        parent_counts = sum_by_key(edges, counts, get_ancestors(child_edges, depth))
        excluded_counts = sum_by_key(
            child_edges >> 8, parent_counts, get_ancestors(query_keys, depth + 1) >> 8
        )
        total = sum_by_key(edges >> 8, counts, lookup_keys >> 8) - excluded_counts
        distinct = sum_by_key(edges >> 8, np.ones_like(counts), lookup_keys >> 8)
        count = sum_by_key(edges, counts, lookup_keys)
        is_coded = is_escaping & (distinct > 0)
        log10_probability[is_coded] += np.log10(
            np.where(count > 0, count, distinct)[is_coded]
            / (total + distinct)[is_coded]
        )
        is_escaping &= count == 0
        child_edges = edges
    return log10_probability - is_escaping * math.log10(N_SYMBOLS - len(child_edges))


def _score_adaptive(text: bytes, order: int) -> float:
    trie: dict[bytes, Counter] = defaultdict(Counter)
    padded = bytes([BOUNDARY_SYMBOL] * order) + text + bytes([BOUNDARY_SYMBOL])
    log10_probability = 0.0
    for position in range(order, len(padded)):
        symbol, excluded = padded[position], Counter()
        path = [
            trie[padded[position - depth : position]] for depth in range(order, -1, -1)
        ]
        for node in filter(None, path):
            total = node.total() - sum(
                node[excluded_symbol] for excluded_symbol in excluded
            )
            log10_probability += math.log10(
                (node[symbol] or len(node)) / (total + len(node))
            )
            if symbol in node:
                break
            excluded = node
        else:
            log10_probability -= math.log10(N_SYMBOLS - len(excluded))
        for node in path:
            node[symbol] += 1
    return log10_probability
