"""Filesystem and scratch space utilities for the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Thread-local Spark property, inherited by child threads.
SCRATCH_FOLDER_PROPERTY = "nightrate.scratchFolder"


def join_path(folder: str, *parts: str) -> str:
    """Join `parts` onto the path or URI `folder`."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority so it resolves to the same location on executors."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and a path within it, for use inside a Spark task."""
    uri_prefix, uri_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", uri_prefix) + quote(uri_path)
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightrate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(shared_folder(spark), "nightrate", f"{prefix}-{uuid.uuid4().hex}")


class NewFolder:
    """A cleanup handle for a path that is about to be written. Pre-existing paths are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _hadoop_path(spark, path)
        self._was_free = not self._filesystem.exists(self._location)

    def remove(self) -> None:
        """Delete the folder recursively, unless it existed before this object was created."""
        if self._was_free:
            self._filesystem.delete(self._location, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in a `with` block or decorated job. Write results elsewhere."""
    spark = SparkSession.active()
    sc = spark.sparkContext
    folder = NewFolder(spark, new_scratch_path(spark, "scratch"))
    outer_scope_path = sc.getLocalProperty(SCRATCH_FOLDER_PROPERTY)
    sc.setLocalProperty(SCRATCH_FOLDER_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_FOLDER_PROPERTY, outer_scope_path)
        folder.remove()


class ScratchTable:
    """An intermediate result materialized in the shared folder so it survives executor loss.

    It is deleted by `drop`, when its `scratch_scope` exits, or otherwise when the application ends.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        scope_path = spark.sparkContext.getLocalProperty(SCRATCH_FOLDER_PROPERTY)
        path = (
            join_path(scope_path, uuid.uuid4().hex)
            if scope_path
            else new_scratch_path(spark, "scratch")
        )
        df.write.parquet(path)
        self._filesystem, self._location = _hadoop_path(spark, path)
        self._filesystem.deleteOnExit(self._location)
        self.rows = spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the table's files. `rows` can't be read afterwards."""
        self._filesystem.delete(self._location, True)


class ScratchBlocks:
    """An RDD of Python objects, cached for reuse across jobs and checkpointed to survive executor loss.

    Its data is deleted by `drop`, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, blocks: RDD):
        folder = shared_folder(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        # The objects are already pickled, so a serialized cache would only add a deserialization step to every job.
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        blocks.checkpoint()
        blocks.count()
        self._filesystem, self._location = _hadoop_path(
            spark, blocks.getCheckpointFile()
        )
        self._filesystem.deleteOnExit(self._location)

    def drop(self) -> None:
        """Unpersist the RDD and delete its checkpoint. `blocks` can't be read afterwards."""
        self.blocks.unpersist()
        self._filesystem.delete(self._location, True)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
