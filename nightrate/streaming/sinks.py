"""Idempotent Parquet sinks that commit each micro-batch exactly once.

Results must be correct for arbitrarily late data, which rules out watermarks. Without them a state store
would grow unbounded, so state is kept in the stored tables instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from nightrate.sources import storage
from nightrate.sources.tables import TableFolder, create_local_dataframe

# A segment is compacted once the newer segments total at least this multiple of its size.
MERGE_RATIO = 2
N_BUCKETS = 4_096


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one subfolder per batch. A batch is visible only after its write has committed."""

    folder: TableFolder
    schema: str | StructType

    def names(self) -> list[str]:
        """Return the names of the committed batches."""
        markers = storage.glob_paths(
            self.folder.spark, storage.join_path(self.path("*"), "_SUCCESS")
        )
        return [marker.split("/")[-2].removeprefix("batch=") for marker in markers]

    def read(self, names: Sequence[int | str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        spark = self.folder.spark
        paths = list(map(self.path, self.names() if names is None else names))
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self.schema)
        )

    def append(self, rows: DataFrame, name: int | str) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        marker = storage.join_path(self.path(name), "_SUCCESS")
        if not storage.exists(self.folder.spark, marker):
            rows.write.mode("overwrite").parquet(self.path(name))
            storage.touch(self.folder.spark, marker)
        return self.read([name])

    def path(self, name: int | str) -> str:
        """Return the path of a batch's subfolder."""
        return storage.join_path(self.folder.root, f"batch={name}")


class Segment(NamedTuple):
    """A range of merged batches, from `first` to `last` inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        """The segment's batch name in a BatchLog."""
        return f"{self.first}_{self.last}"


class UpsertTable:
    """A log-structured upsert table. `merge_fn` resolves conflicting rows and must be associative.

    Rewriting the whole table for every batch would get more expensive as it grows. Instead, each batch is written
    as a new segment, and older segments are compacted into it only once they reach the `MERGE_RATIO` threshold.
    Segment count and write amplification therefore grow logarithmically with table size.

    Segments superseded by compaction are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        folder: TableFolder,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._log = BatchLog(folder, schema)
        self._merge = merge_fn
        self._written: dict[Segment, storage.NewFolder] = {}

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table unless it is already committed."""
        spark = rows.sparkSession
        segments = self._segments()
        if segments and segments[-1].last >= batch_id:
            return
        sizes = [
            storage.size_in_bytes(spark, self._log.path(segment.name))
            for segment in segments
        ]
        while sizes and sum(sizes[1:]) < MERGE_RATIO * sizes[0]:
            del sizes[0], segments[0]
        merged = Segment(segments[0].first if segments else batch_id, batch_id)
        self._written[merged] = storage.NewFolder(spark, self._log.path(merged.name))
        self._log.append(
            self._merge(
                self._log.read([segment.name for segment in segments]).unionByName(rows)
            ),
            merged.name,
        )
        for superseded in self._written.keys() & set(segments):
            self._written.pop(superseded).remove()

    def read(self) -> DataFrame:
        """Return the current rows, merged across all active segments."""
        unmerged_df = self.unmerged()
        return self._merge(unmerged_df).select(unmerged_df.columns)

    def unmerged(self) -> DataFrame:
        """Read all active segments without resolving conflicts between them."""
        return self._log.read([segment.name for segment in self._segments()])

    def _segments(self) -> list[Segment]:
        """Return the active segments (those not superseded by compaction), oldest first."""
        committed = (Segment(*map(int, name.split("_"))) for name in self._log.names())
        active = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active


class DeduplicatedLog:
    """A BatchLog that deduplicates rows by key across batches.

    Previously seen keys are stored in an index table, hash-bucketed by `bucket_key`. This expression must be equal
    for all duplicates of a row and should have low cardinality within a batch, such as the event hour. Each batch
    then reads only the row groups for its own buckets.
    """

    def __init__(
        self,
        folder: TableFolder,
        schema: str | StructType,
        keys: Sequence[str],
        bucket_key: Column,
    ):
        self._log = BatchLog(folder, schema)
        self._keys = list(keys)
        self._bucket = pmod(F.hash(bucket_key), lit(N_BUCKETS)).alias("bucket")
        seen_schema = self._log.read([]).select(self._bucket, *keys).schema
        self._seen = UpsertTable(
            folder.subfolder("_seen"), seen_schema, _sort_by_bucket
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows whose keys were not seen in earlier batches. `rows` must be unique by key."""
        seen_keys_df = self._seen.unmerged()
        if seen_keys_df.inputFiles():
            buckets = [
                row.bucket for row in rows.select(self._bucket).distinct().collect()
            ]
            seen_keys_df = seen_keys_df.filter(
                f"bucket in ({', '.join(map(str, buckets)) or 'null'})"
            )
            rows = rows.join(seen_keys_df, self._keys, "left_anti")
        appended_df = self._log.append(rows, batch_id)
        self._seen.upsert(appended_df.select(self._bucket, *self._keys), batch_id)
        return appended_df

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._log.read()


def _sort_by_bucket(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")
