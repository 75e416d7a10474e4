"""Shared utilities for text operators: input preparation, size-limited samples and tables, and chunked processing."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from nightrate.llm.arrays import lengths_to_offsets, find_run_offsets
from nightrate.operators.ranking import first_row_per_key
from nightrate.operators.sizing import (
    is_small,
    materialize,
    source_bytes,
    effective_parallelism,
)
from nightrate.session import session_setting

Value = TypeVar("Value")
Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time, to bound its memory use. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
SAMPLE_MARGIN_ROWS = 100
# Below this many bytes per core, the input files produce too few splits to keep the cluster busy.
SPLIT_BYTES = 4 << 20
# Spark's default limit is 64 MB, and it holds several copies of each batch in off-heap memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Shared(Generic[Value]):
    """A broadcast value of bounded size, deserialized once per Python worker and cached across tasks."""

    def __init__(self, value: Value):
        self._sent = SparkSession.active().sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        """Return this worker's copy, deserializing it on first access."""
        cache = self._sent.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def repartition_texts(documents: DataFrame) -> DataFrame:
    """Repartition inputs with few splits across all cores. Text processing costs far more than the shuffle."""
    n_tasks = effective_parallelism(documents)
    return (
        documents.repartition(n_tasks)
        if n_tasks > 1 and source_bytes(documents) < n_tasks * SPLIT_BYTES
        else documents
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts first (nulls last).

    Ids are almost always unique, so checking the id column for duplicates first usually avoids shuffling the text.
    """
    documents = documents.filter(col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    candidates = documents.select(
        "doc_id", "text", isnull("text").alias("missing"), struct("*").alias("row")
    )
    return first_row_per_key(candidates, ["doc_id"], ["missing", "text"]).select(
        "row.*"
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text) with unique ids and no nulls. See `deduplicate_by_id` and `sanitize_text`."""
    deduplicated = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text")
    )
    return repartition_texts(deduplicated).withColumn("text", sanitize_text("text"))


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count needed to use all cores with at most `partition_bytes` of text per partition."""
    total_bytes = (
        texts.agg(
            F.sum(octet_length("text") + lit(ROW_OVERHEAD_BYTES).cast("long"))
        ).first()[0]
        or 0
    )
    return max(effective_parallelism(texts), total_bytes // partition_bytes + 1)


def sample_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` rows. Keep `df` narrow, and broadcast join the sample to the texts.

    Selects the rows with the lowest id hashes. A prefilter sends only about twice `limit` rows to the final sort.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * limit + SAMPLE_MARGIN_ROWS) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(limit)
    )


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep all rows whose `count` meets a threshold, chosen from a histogram so that at most `limit` rows remain."""
    count_bin = floor(4 * log2("count")).alias("level")
    n_rows = 0
    for threshold, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_rows += bin_size
        if n_rows > limit:
            return counts.filter(count_bin > threshold)
    return counts


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and immediately clean up its upstream shuffle files."""
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded` on `doc_id`. Text is shuffled only if the ids are too many to broadcast."""
    ids = stored(excluded.select("doc_id").distinct())
    filtered = documents.join(
        broadcast(ids) if is_small(ids) else ids, "doc_id", "left_anti"
    )
    return filtered.select(documents["*"])


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices that split the text evenly into chunks of up to about `chunk_bytes`."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    chunk_ids = offsets[:-1] * (offsets[-1] // chunk_bytes + 1) // max(offsets[-1], 1)
    return [slice(start, end) for start, end in pairwise(find_run_offsets(chunk_ids))]


def stream_chunks(
    texts: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of non-empty chunks. The `text` column must have no nulls."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in get_chunk_slices(batch["text"], chunk_bytes)
        )
        release_memory()

    _limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(process_partition, schema)


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to one chunk at a time. See `stream_chunks`."""
    return stream_chunks(texts, lambda chunks: map(func, chunks), schema, chunk_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of sanitized text. It must produce one `return_type` value per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in get_chunk_slices(texts, chunk_bytes)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(sanitize_text(text))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit if unset. It must stay set because results are evaluated lazily."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
