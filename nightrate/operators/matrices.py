"""Distributed sums of fixed-size arrays, used to compute sufficient statistics for model fitting."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nightrate.functions.arrays import split_batches, to_lists, to_matrix
from nightrate.operators.sizing import MAX_TASKS, source_bytes

SLICE_LENGTH = 32_768
TASKS_PER_CORE = 4
BYTES_PER_TASK = 2 * 1024**3
MAX_FETCHED_BYTES = 64 * 1024 * 1024
MAX_PENDING_BYTES = 32 * 1024 * 1024

# Integer keys and a matrix with one row per key.
KeyedRows = tuple[np.ndarray, np.ndarray]


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate every batch of rows into an array of `shape` by calling `add_batch(total, batch)`.

    Each task keeps one partial sum. If these are too large to collect together, they are split into slices that
    are summed on the executors, so the driver collects only one array of `shape` regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        for start in range(0, total.size, SLICE_LENGTH):
            slice_sum = total.reshape(1, -1)[:, start : start + SLICE_LENGTH]
            if slice_sum.any():
                yield pa.record_batch({"start": [start], "piece": to_lists(slice_sum)})

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slice_sum = sum(
            to_matrix(batch["piece"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "piece": to_lists(slice_sum)})

    schema = "start bigint, piece array<double>"
    # Every task emits a full-size partial sum, so its input should be much larger than that.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(TASKS_PER_CORE * n_cores, source_bytes(df) // BYTES_PER_TASK), MAX_TASKS
    )
    result = np.zeros(math.prod(shape))
    slices_df = df.coalesce(n_tasks).mapInArrow(sum_partition, schema)
    if n_tasks * result.nbytes > MAX_FETCHED_BYTES:
        slices_df = slices_df.groupBy("start").applyInArrow(sum_slice, schema)
    for start, slice_sum in zip(*slices_df.toArrow().columns, strict=True):
        result[
            start.as_py() : start.as_py() + len(slice_sum)
        ] += slice_sum.values.to_numpy()
    return result.reshape(shape)


def sum_by_key(
    df: DataFrame,
    shape: tuple[int, int],
    map_batch: Callable[[pa.RecordBatch], KeyedRows],
) -> np.ndarray:
    """Return a matrix of `shape` whose row k is the sum of all rows that `map_batch(batch)` emits with key k.

    Unlike in `sum_arrays`, a task buffers only the keys it sees and flushes them when the buffer grows too large.
    `map_batch` receives one chunk of rows at a time, so task memory is independent of partition and batch size.
    """

    def combine_by_key(chunks: Iterable[KeyedRows]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        sums = np.empty((0, shape[1]))
        for chunk_keys, chunk_rows in chunks:
            if sums.nbytes > MAX_PENDING_BYTES:
                yield pa.record_batch({"key": keys, "row": to_lists(sums)})
                keys, sums = keys[:0], sums[:0]
            if len(merged_keys := np.union1d(keys, chunk_keys)) > len(keys):
                resized_sums = np.zeros((len(merged_keys), shape[1]))
                resized_sums[merged_keys.searchsorted(keys)] = sums
                keys, sums = merged_keys, resized_sums
            flat_indices = keys.searchsorted(chunk_keys)[:, None] * shape[
                1
            ] + np.arange(shape[1])
            np.add.at(sums.reshape(-1), flat_indices.ravel(), chunk_rows.ravel())
        if len(keys):
            yield pa.record_batch({"key": keys, "row": to_lists(sums)})

    def to_keyed_rows(batch: pa.RecordBatch) -> KeyedRows:
        return batch["key"].to_numpy(), to_matrix(batch["row"])

    schema = "key bigint, row array<double>"
    partial_sums_df = df.mapInArrow(
        lambda batches: combine_by_key(map(map_batch, split_batches(batches))), schema
    )
    sorted_df = partial_sums_df.repartition("key").sortWithinPartitions("key")
    totals_df = sorted_df.mapInArrow(
        lambda batches: combine_by_key(map(to_keyed_rows, split_batches(batches))),
        schema,
    )
    result = np.zeros(shape)
    for batch in totals_df.toArrow().to_batches():
        np.add.at(result, *to_keyed_rows(batch))
    return result


def cross_products(df: DataFrame, values: Column, width: int) -> np.ndarray:
    """Compute the Gram matrix Z'Z, where each row of Z is a 1 followed by the `width` elements of `values`."""

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = np.column_stack([np.ones(len(batch)), to_matrix(batch["values"])])
        total += rows.T @ rows

    return sum_arrays(
        df.select(values.alias("values")), (1 + width, 1 + width), add_batch
    )
