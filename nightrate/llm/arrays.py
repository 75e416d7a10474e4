"""Ragged arrays backed by flat NumPy buffers, for use inside Spark tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build from values and their row indices, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column, treating nulls as empty rows."""
        column = to_contiguous_array(column)
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
    ) -> "Ragged":
        """Build a zero-copy view of a string or binary column as `dtype` elements. The column must have no nulls."""
        column = to_contiguous_array(column).cast(pa.large_binary())
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, first: "Ragged", *rest: "Ragged") -> "Ragged":
        """Concatenate the rows of the given ragged arrays, in order."""
        offsets = [first.offsets]
        for array in filter(len, rest):
            offsets.append(offsets[-1][-1] + array.offsets[1:])
        return cls(
            np.concatenate([array.values for array in (first, *rest)]),
            np.concatenate(offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.lengths())

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array. Spark copies binary values in bulk, but lists element by element."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, pa.py_buffer(byte_offsets), data]
        )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)
