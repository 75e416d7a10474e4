"""Route rows to a forest's packs of subtrees and sum the packs' contributions for each row.

Rows are binned and shuffled in serialized batches. Waves of trees are processed sequentially, and only the
running totals are kept between waves, so storage use doesn't grow with the number of trees.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from nightrate.functions.arrays import (
    binary_to_matrix,
    mix64,
    matrix_to_binary,
    to_lists,
    to_matrix,
)
from nightrate.models.bins import Bins
from nightrate.models.trees import Tree, trees_from_arrow
from nightrate.operators.joins import lookup_join
from nightrate.operators.matrices import sum_arrays
from nightrate.operators.sizing import group_round_robin, materialize
from nightrate.session import short_lived_shuffles
from nightrate.sources.storage import ScratchTable
from nightrate.sources.tables import create_local_dataframe

MIN_VISITS_PER_TASK = 1_500
# Covers both a task's binned input rows and the contributions it returns.
MAX_BYTES_PER_TASK = 48 * 1024 * 1024
# Contributions are aggregated in blocks of this many consecutive rows.
BLOCK_ROWS = 1_024
CONTRIBUTIONS_SCHEMA = "block bigint, pack bigint, rows binary, shares binary"

# Maps a pack's (tree ID, subtree) pairs and one bin matrix per vector column to per-row contributions.
ContributionFn = Callable[..., np.ndarray]


def sum_pack_contributions(
    df: DataFrame,
    vector_cols: Sequence[str],
    top_trees_df: DataFrame,
    subtrees_df: DataFrame,
    bins: Bins,
    contribution_fn: ContributionFn,
    n_outputs: int,
) -> DataFrame:
    """Sum `contribution_fn` over the packs each row reaches, mapping (kept, `vector_cols`...) to (kept, result)."""

    def encode(*columns: pa.Array) -> pa.Array:
        # Treat NaN as -inf, since it never exceeds a threshold.
        return matrix_to_binary(
            np.hstack(
                [bins.of(np.fmax(to_matrix(column), -np.inf)) for column in columns]
            )
        )

    def sum_block(block: pa.Table) -> pa.Table:
        # Sort by pack so the floating-point sum doesn't depend on arrival order.
        row_ids, contributions = _deserialize_rows(
            block.sort_by("pack"), "shares", np.float64
        )
        row_ids, inverse = np.unique(row_ids, return_inverse=True)
        sums = np.bincount(
            (inverse[:, None] * n_outputs + np.arange(n_outputs)).ravel(),
            contributions.ravel(),
        )
        return _contributions_by_block(-1, row_ids, sums.reshape(-1, n_outputs))

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, sums in (
            _deserialize_rows(batch, "shares", np.float64) for batch in batches
        ):
            yield pa.record_batch({"row": row_ids, "result": to_lists(sums)})

    encoded = arrow_udf(encode, "binary")(*vector_cols).alias("bins")
    df = materialize(
        df.select("kept", encoded).withColumn("row", monotonically_increasing_id())
    )
    totals = None
    for (wave,) in sorted(top_trees_df.select("wave").distinct().collect()):
        top_trees = [
            bins.encode_tree(tree)
            for tree in trees_from_arrow(
                top_trees_df.filter(col("wave") == wave).toArrow()
            )
        ]
        with short_lived_shuffles(df.sparkSession):
            contributions_df = _compute_contributions(
                df.select("row", "bins"),
                len(vector_cols),
                top_trees,
                subtrees_df,
                bins,
                contribution_fn,
                n_outputs,
            )
            contributions_df = (
                contributions_df.union(totals.rows) if totals else contributions_df
            )
            previous_totals, totals = totals, ScratchTable(
                contributions_df.groupBy("block").applyInArrow(
                    sum_block, CONTRIBUTIONS_SCHEMA
                )
            )
        if previous_totals:
            previous_totals.drop()
    results_df = totals.rows.mapInArrow(
        explode_blocks, "row bigint, result array<double>"
    )
    return df.join(results_df.hint("merge"), "row").select("kept", "result")


def _compute_contributions(
    df: DataFrame,
    n_vectors: int,
    top_trees: Sequence[Tree],
    subtrees_df: DataFrame,
    bins: Bins,
    contribution_fn: ContributionFn,
    n_outputs: int,
) -> DataFrame:
    """Evaluate each pack on the rows that `top_trees` route to it, replicating it across tasks by row count."""
    spark = df.sparkSession
    first_pack = int(min(tree.value.min() for tree in top_trees))
    last_pack = int(max(tree.value.max() for tree in top_trees))

    def route_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pack_ids, row_indices = _route_rows_to_packs(
            top_trees, *_split_vectors(x, n_vectors)
        )
        return pack_ids - first_pack, row_indices

    def count_rows(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += np.bincount(
            route_rows(binary_to_matrix(batch["bins"]))[0], minlength=len(total)
        )

    rows_per_pack = sum_arrays(df, (last_pack - first_pack + 1,), count_rows)
    target_rows = max(
        MIN_VISITS_PER_TASK,
        rows_per_pack.sum() // spark.sparkContext.defaultParallelism + 1,
    )
    rows_per_task = min(
        target_rows, MAX_BYTES_PER_TASK // (n_vectors * len(bins.edges) + 8 * n_outputs)
    )
    n_tasks = np.ceil(rows_per_pack / rows_per_task).astype(np.int64)
    first_task = n_tasks.cumsum() - n_tasks
    pack_by_task = np.arange(first_pack, last_pack + 1).repeat(n_tasks)

    def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            x = binary_to_matrix(batch["bins"])
            pack_indices, row_indices = route_rows(x)
            task_ids = (
                first_task[pack_indices]
                + mix64(row_ids).view(np.int64)[row_indices] % n_tasks[pack_indices]
            )
            for task_id, indices in zip(
                *_group_indices(task_ids.astype(np.int32)), strict=True
            ):
                task_rows = row_indices[indices]
                yield pa.record_batch(
                    {
                        "task": [task_id],
                        "rows": [row_ids[task_rows].tobytes()],
                        "bins": [x[task_rows].tobytes()],
                    }
                )

    def evaluate_pack(row_batches: pa.Table, pack: pa.Table) -> pa.Table:
        if not len(row_batches):
            return _contributions_by_block(
                -1, np.empty(0, np.int64), np.empty((0, n_outputs))
            )
        row_ids, x = _deserialize_rows(row_batches, "bins", np.uint8)
        subtrees = zip(
            sorted(pack["tree"].to_pylist()),
            map(bins.encode_tree, trees_from_arrow(pack)),
            strict=True,
        )
        return _contributions_by_block(
            pack["pack"][0].as_py(),
            row_ids,
            contribution_fn(subtrees, *_split_vectors(x, n_vectors)),
        )

    tasks_df = create_local_dataframe(
        spark, list(enumerate(pack_by_task.tolist())), "task int, pack bigint"
    )
    replicated_df = lookup_join(
        subtrees_df.filter(col("pack").between(first_pack, last_pack)).drop("impurity"),
        tasks_df,
        ["pack"],
        "inner",
    )
    assigned_df = df.mapInArrow(assign_tasks, "task int, rows binary, bins binary")
    grouped_rows, grouped_packs = (
        group_round_robin(side_df, "task", max(1, len(pack_by_task)))
        for side_df in (assigned_df, replicated_df)
    )
    return grouped_rows.cogroup(grouped_packs).applyInArrow(
        evaluate_pack, CONTRIBUTIONS_SCHEMA
    )


def _route_rows_to_packs(
    top_trees: Sequence[Tree], x: np.ndarray, donors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (pack IDs, row indices) routes, including those with any one feature from `donors`, if given."""
    routes = []
    for tree in top_trees:
        pack_offsets = tree.value.astype(np.int64) * len(x)
        routes.append(pack_offsets[tree.leaves(x)] + np.arange(len(x)))
        if donors is not None:
            permuted = tree.detours(x, donors)
            routes.append(pack_offsets[permuted.leaves] + permuted.rows)
    routes = np.sort(np.concatenate(routes))
    return np.divmod(routes[np.append(True, routes[1:] != routes[:-1])], len(x))


def _split_vectors(x: np.ndarray, n_vectors: int) -> list[np.ndarray]:
    return list(map(np.ascontiguousarray, np.hsplit(x, n_vectors)))


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys and the indices at which each occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.split(order, starts)[1:]


def _contributions_by_block(
    pack_id: int, row_ids: np.ndarray, contributions: np.ndarray
) -> pa.Table:
    blocks, block_indices = _group_indices(row_ids // BLOCK_ROWS)
    rows, contributions = (
        pa.array([array[indices].tobytes() for indices in block_indices], pa.binary())
        for array in (row_ids, contributions)
    )
    return pa.table(
        {
            "block": blocks,
            "pack": np.full(len(blocks), pack_id),
            "rows": rows,
            "shares": contributions,
        }
    )


def _deserialize_rows(
    table: pa.Table | pa.RecordBatch, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary row batches into row IDs and a matrix of their `column` values."""
    row_ids, values = (b"".join(table[name].to_pylist()) for name in ("rows", column))
    row_ids = np.frombuffer(row_ids, np.int64)
    return row_ids, np.frombuffer(values, dtype).reshape(len(row_ids), -1)
