"""Shuffle one small record per word of a corpus without the overhead of a Spark row per record.

A task serializes its records into one binary block per bucket, sent as a single row. Blocks are byte-transposed (the
first byte of every record, then the second, and so on), which lets the shuffle compress ids and positions.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightrate.functions.arrays import mix64
from nightrate.llm.arrays import Ragged, concat_ranges, find_run_offsets
from nightrate.llm.corpus import release_memory

SHUFFLE_BLOCK_SCHEMA = "bucket int, parcel binary"
# Approximate bytes of source text per bucket, and per segment of records that a task serializes at a time.
BUCKET_TEXT_BYTES = 4 << 20
SEGMENT_BYTES = 3 << 20


def pack(
    record_dtype: np.dtype,
    partition_keys: np.ndarray,
    n_buckets: int,
    **fields: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition records by integer `partition_keys` and serialize their `fields` into one block per bucket."""
    buckets = (mix64(partition_keys) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    records = np.empty(len(order), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name][order]
    offsets = find_run_offsets(buckets[order])
    planes = [
        Ragged(plane, offsets).to_bytes()
        for plane in records.view(np.uint8).reshape(-1, record_dtype.itemsize).T
    ]
    blocks = pc.binary_join_element_wise(*planes, b"")
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), "parcel": blocks}
    )


def map_buckets(
    blocks: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle `blocks` by bucket and apply `func` to each bucket's records. Record order is not guaranteed."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = func(
            _deserialize_records(Ragged.from_bytes(bucket["parcel"]), record_dtype)
        )
        release_memory()
        return pa.Table.from_batches([result])

    return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)


def _deserialize_records(blocks: Ragged, record_dtype: np.dtype) -> np.ndarray:
    record_counts = blocks.lengths() // record_dtype.itemsize
    byte_indices = concat_ranges(blocks.offsets[:-1], record_counts)
    stride = np.repeat(record_counts, record_counts)
    records = np.empty((len(byte_indices), record_dtype.itemsize), np.uint8)
    for plane in records.T:
        plane[:] = blocks.values[byte_indices]
        byte_indices += stride
    return records.reshape(-1).view(record_dtype)
