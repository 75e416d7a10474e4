"""Size checks that guard every broadcast, single-partition window and collect in the library.

Operators use their direct plan only when a table is known to be small, and otherwise fall back to an equivalent
distributed plan. Setting `spark.nightrate.smallTableBytes` to 0 forces the distributed plans.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from nightrate.sources.storage import ScratchTable

SMALL_TABLE_SETTING = "spark.nightrate.smallTableBytes"
SMALL_TABLE_BYTES = 10 * 1024 * 1024
LOCAL_ROWS = 10_000
MIN_BYTES_PER_CORE = 100 * 1024
MAX_TASKS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a result that must be small, such as a list of columns or model parameters, exceeds its limit."""


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the files that `df` reads, using plan statistics without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = {
        scan.semanticHash(): scan for scan in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(scan.computeStats().sizeInBytes()) for scan in scans.values())


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs of `df` are small enough to process in a single task."""
    return source_bytes(df) < int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, truncating its lineage."""
    return ScratchTable(df).rows


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` if its sources are large, so that `is_small` reflects its own size instead of theirs."""
    return df if is_small(df) else materialize(df)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse: as a local DataFrame if it has few rows, otherwise on shared storage."""
    sized_df = ensure_size_estimate(summary_df)
    head = sized_df.limit(LOCAL_ROWS + 1).toArrow()
    if len(head) > LOCAL_ROWS:
        return materialize(summary_df) if sized_df is summary_df else sized_df
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table. Raise TooManyRowsError instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).toArrow()
    if len(rows) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}.")
    return rows


def effective_parallelism(df: DataFrame) -> int:
    """Return a task count based on the input size, capped at the cluster's default parallelism."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(source_bytes(df) // MIN_BYTES_PER_CORE, n_cores))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table before expensive per-row work. Large tables already have enough input splits."""
    n_partitions = effective_parallelism(df)
    return df.repartition(n_partitions) if n_partitions > 1 and is_small(df) else df


def group_round_robin(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Group by a column of consecutive integer IDs, assigning groups to partitions round-robin.

    Use this for small but expensive groups, where hash partitioning would cause skew and Spark would coalesce
    the small partitions.
    """
    return df.repartitionById(min(n_groups, MAX_TASKS), group_id_col).groupBy(
        group_id_col
    )
