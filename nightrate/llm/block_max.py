"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011), for use inside tasks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from nightrate.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from nightrate.llm.sparse import SparseRows

BLOCK_ROWS = 64
# Queries are searched together, about this many of their terms at a time.
TERMS_PER_SEARCH = 8192


@dataclass(frozen=True)
class BlockMaxIndex:
    """Rows of non-negative weights, cut into blocks. For each term and block: its postings, and their largest weight.

    The maxima bound what any row of a block can score. A query visits blocks from the highest bound down, and stops
    when the bound falls below its k-th best score. The more alike the rows of a block, the earlier that is.

    Only the pairs of term and block that have postings take up room. `lists` numbers them in ascending order, as
    `term * n_blocks + block`; `postings` has a row for each, and `maxima` a row for each term.
    """

    n_blocks: int
    lists: np.ndarray
    maxima: SparseRows
    postings: SparseRows

    @classmethod
    def build(cls, rows: SparseRows, n_terms: int) -> "BlockMaxIndex":
        """Index `rows` in the order given."""
        n_blocks = len(rows) // BLOCK_ROWS + 1
        blocks, places = np.divmod(rows.rows(), BLOCK_ROWS)
        lists = rows.columns.astype(np.int64) * n_blocks + blocks
        order = np.argsort(lists, kind="stable")
        postings = SparseRows(
            places[order], rows.weights[order], find_run_offsets(lists[order])
        )
        firsts = postings.offsets[:-1]
        lists = lists[order[firsts]]
        largest = np.maximum.reduceat(postings.weights, firsts)
        maxima = SparseRows(
            lists % n_blocks,
            largest,
            np.searchsorted(lists, np.arange(n_terms + 1) * n_blocks),
        )
        return cls(n_blocks, lists, maxima, postings)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query its `k` best rows and their scores, best first, earlier rows winning ties.

        Rows that share no term with a query are no results; their places hold the row -1 and the score 0.
        """
        edges = find_run_offsets(
            lengths_to_offsets(queries.lengths() + 1)[:-1] // TERMS_PER_SEARCH
        )
        found = [
            self._search(queries.take(np.arange(first, last)), k)
            for first, last in pairwise(edges)
        ]
        rows, scores = zip((np.empty((0, k), int), np.empty((0, k))), *found)
        return np.concatenate(rows), np.concatenate(scores)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        # The margin covers bounds and scores being summed in different orders.
        bounds = self._bounds(queries) * (1 + 1e-12)
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for next_best in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, next_best[active]]
            active = active[(bound > 0) & (bound >= scores[active, -1])]
            if not len(active):
                break
            blocks = next_best[active]
            met_rows = np.hstack(
                [rows[active], blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)]
            )
            met_scores = np.hstack(
                [scores[active], self._score_blocks(queries.take(active), blocks)]
            )
            best = np.lexsort((met_rows, -met_scores))[:, :k]
            rows[active], scores[active] = (
                np.take_along_axis(met, best, 1) for met in (met_rows, met_scores)
            )
        return rows, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """The most that each query can score in each block."""
        met = self.maxima.take(queries.columns)
        cells = np.repeat(queries.rows() * self.n_blocks, met.lengths()) + met.columns
        products = np.repeat(queries.weights, met.lengths()) * met.weights
        return np.bincount(cells, products, len(queries) * self.n_blocks).reshape(
            -1, self.n_blocks
        )

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """The scores of each query for all rows of its block, from the postings of its terms there."""
        owners = queries.rows()
        lists = queries.columns.astype(np.int64) * self.n_blocks + blocks[owners]
        starts, ends = self.postings.offsets[
            np.searchsorted(self.lists, [lists, lists + 1])
        ]
        lengths = ends - starts
        entries = concat_ranges(starts, lengths)
        cells = np.repeat(owners * BLOCK_ROWS, lengths) + self.postings.columns[entries]
        products = np.repeat(queries.weights, lengths) * self.postings.weights[entries]
        return np.bincount(cells, products, len(queries) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
