"""Sparse text feature vectors and the document frequencies used to weight them."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from nightrate.llm.corpus import Batches, stream_chunks

SPARSE_VECTOR_SCHEMA = "columns binary, weights binary"


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: row `i` holds the entries from `offsets[i]` to `offsets[i + 1]`."""

    columns: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """Deserialize a matrix from the two SPARSE_VECTOR_SCHEMA columns."""
        columns = Ragged.from_bytes(table["columns"], np.int32)
        return cls(
            columns.values,
            Ragged.from_bytes(table["weights"], np.float64).values,
            columns.offsets,
        )

    def to_columns(self) -> dict[str, pa.Array]:
        """Serialize the matrix to the two SPARSE_VECTOR_SCHEMA columns."""
        arrays = {
            "columns": self.columns.astype(np.int32),
            "weights": self.weights.astype(np.float64),
        }
        return {
            name: Ragged(values, self.offsets).to_bytes()
            for name, values in arrays.items()
        }

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the number of entries in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.weights[entry_indices],
            lengths_to_offsets(lengths),
        )

    def unit_length(self, weights: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given weights, L2-normalizing each non-empty row."""
        norms = np.repeat(np.sqrt(self._row_sums(weights**2)), self.lengths())
        return SparseRows(self.columns, weights / norms, self.offsets)

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        return self._row_sums(matrix.take(self.columns, axis=0) * self.weights[:, None])

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self), *values.shape[1:]))
        is_nonempty = self.lengths() > 0
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums


def count_document_frequencies(
    texts: DataFrame, vectorize: Callable[[pa.Array], SparseRows], n_features: int
) -> tuple[np.ndarray, int]:
    """Return each feature's document frequency and the document count. Each task emits its partial sums once."""

    def aggregate_partition(chunks: Batches) -> Batches:
        totals = np.zeros(n_features + 1, np.int64)
        for chunk in chunks:
            totals += np.append(
                np.bincount(vectorize(chunk["text"]).columns, minlength=n_features),
                len(chunk),
            )
        yield pa.record_batch(
            {"feature": np.arange(len(totals)), "total": totals}
        ).filter(totals > 0)

    feature_counts = stream_chunks(
        texts.select("text"), aggregate_partition, "feature long, total long"
    )
    feature_counts = (
        feature_counts.groupBy("feature").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(n_features + 1, np.int64)
    totals[feature_counts["feature"].to_numpy()] = feature_counts["total"].to_numpy()
    return totals[:-1], int(totals[-1])


def compute_idf(frequencies: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency, which is 1 for a feature present in every document."""
    return 1 + np.log((1 + n_documents) / (1 + frequencies))
