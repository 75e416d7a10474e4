"""Executor-side conversions between Arrow arrays and NumPy matrices."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Rows per chunk, sized so that the arrays fit in the CPU cache.
CHUNK_ROWS = 2_000


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix to a binary array. Spark copies binary values in bulk, but lists element by element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def binary_to_matrix(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty binary array to a byte matrix. Inverse of `matrix_to_binary`."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    width = len(array[0].as_py())
    packed = array.cast(pa.binary(width))
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(array) * width, packed.offset * width
    ).reshape(-1, width)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, for tables with large rows such as whole files or trees."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most CHUNK_ROWS rows."""
    return (
        batch.slice(start, CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), CHUNK_ROWS)
    )


def map_vectors(
    func: Callable[..., np.ndarray], return_type: str, *vectors: Column
) -> Column:
    """Apply `func` to array columns as a vectorised Arrow UDF.

    `func` receives one matrix per column and returns a scalar or a vector for each input row. `return_type` is
    the Spark type of that result.
    """

    def apply(*batches: pa.Array) -> pa.Array:
        n_chunks = math.ceil(len(batches[0]) / CHUNK_ROWS)
        chunks = (np.array_split(to_matrix(batch), n_chunks) for batch in batches)
        result = np.concatenate(list(map(func, *chunks)))
        return pa.array(result) if result.ndim == 1 else to_lists(result)

    return arrow_udf(apply, return_type)(*vectors)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
