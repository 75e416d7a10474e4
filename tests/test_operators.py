"""Tests for the generic operators against brute-force results, under both direct and distributed plans."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    sequence,
    spark_partition_id,
)

from nightrate.functions.arrays import CHUNK_ROWS, to_matrix
from nightrate.operators import sizing
from nightrate.operators.joins import lookup_join, salted_join
from nightrate.operators.matrices import cross_products, sum_by_key
from nightrate.operators.packing import select_elements, pack, unpack
from nightrate.operators.quantiles import quantiles
from nightrate.operators.ranking import (
    first_row_per_key,
    with_running_total,
    top_k_per_group,
)
from nightrate.operators.reshape import conform_to_schema, union_by_name
from nightrate.operators.sampling import sample_rows
from nightrate.session import run_concurrently, session_setting
from nightrate.sources import storage
from tests.support import get_physical_plan, collect_sorted_rows

QUANTILES = {
    "lowest": 0.0,
    "quarter": 0.25,
    "third": 1 / 3,
    "half": 0.5,
    "highest": 1.0,
}


def test_quantiles_match_numpy_on_edge_cases(table, both_plans, monkeypatch):
    monkeypatch.setattr("nightrate.operators.quantiles.EXACT_BLOCK_ROWS", 10)
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.standard_cauchy(3000),
        "crowded": 40.7 + rng.random(3000) * 1e-9,
        "tied": np.append(np.full(2000, 5.0), rng.integers(0, 10, 500)),
        "extreme": np.array([-1e308, -1e-310, -0.0, 0.0, 5e-324, 1e308]),
        "single": np.array([3.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("tied", None),
        ("empty", None),
    ]
    actual = {
        row.name: row
        for row in quantiles(
            table("name string, x double", rows), "x", ["name"], QUANTILES
        ).collect()
    }
    assert set(actual) == set(groups)
    for name, values in groups.items():
        assert actual[name].n_values == len(values)
        np.testing.assert_allclose(
            actual[name][2:],
            np.quantile(values, list(QUANTILES.values())),
            rtol=1e-14,
            atol=1e-320,
        )


def test_nearest_quantiles_round_half_up(table, both_plans):
    df = table("x int", [(value,) for value in (1, 2, 3, 10, 20, 21)])
    assert collect_sorted_rows(
        quantiles(df, "x", [], QUANTILES, interpolate=False)
    ) == [(6, 1, 2, 3, 10, 21)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, how):
    keys = [1] * 200 + [None] * 100 + [9] * 60 + [2, 3, 4]
    df = table("key bigint, place int", [(key, i) for i, key in enumerate(keys)])
    lookup_df = table(
        "key int, label string",
        [(1, "hot"), (2, "rare"), (7, "unused"), (None, "never")],
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how, rows_per_salt=20)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, table):
    df = spark.range(0, 6400, numPartitions=32).select((col("id") * 0).alias("key"))
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = salted_join(
            df, table("key bigint", [(0,)]), ["key"], "inner", rows_per_salt=200
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) <= 6400 / 3


def test_lookup_join_broadcasts_only_small_lookups(spark, table):
    df = spark.range(100)
    lookup_df = table("id bigint, label string", [(1, "one")])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "SortMergeJoin" not in get_physical_plan(
            lookup_join(df, lookup_df, ["id"])
        )
        with session_setting(spark, sizing.SMALL_TABLE_SETTING, "0"):
            assert "SortMergeJoin" in get_physical_plan(
                lookup_join(df, lookup_df, ["id"])
            )


def test_large_lookup_join_does_not_broadcast_exploded_input(spark, distributed_plans):
    exploded_df = spark.range(1).select(
        explode(sequence("id", col("id") + 99)).alias("id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(exploded_df, spark.range(50), ["id"], "inner")
    )


def test_running_total_spans_range_partitions(table, both_plans):
    weights = {
        name: [(7 * i) % 5 for i in range(size)]
        for name, size in (("hot", 900), ("rare", 3), (None, 40))
    }
    rows = [
        (name, -i, weight)
        for name, values in weights.items()
        for i, weight in enumerate(values)
    ]
    df = table("name string, place int, weight int", rows).repartition(5)
    totals_df = with_running_total(
        df, ["name"], [desc("place")], col("weight"), "total"
    )
    actual = totals_df.orderBy(desc("place")).collect()
    for name, values in weights.items():
        assert [row.total for row in actual if row.name == name] == list(
            accumulate(values)
        )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("odd", col("id") % 2),
        ["odd"],
        [desc("id")],
        2,
        "rank",
    )
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_first_row_per_key_keeps_entire_row_and_groups_null_keys(table):
    rows = [
        (3, "nyc", 7, "late"),
        (1, "nyc", 7, None),
        (2, "la", 7, "other"),
        (5, "la", None, "b"),
        (4, "la", None, "a"),
    ]
    deduplicated_df = first_row_per_key(
        table("seq int, city string, id int, note string", rows),
        ["city", "id"],
        ["seq"],
        n=count("*"),
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "nyc", 7, None, 2),
        (2, "la", 7, "other", 1),
        (4, "la", None, "a", 2),
    ]


def test_samples_are_exact_size_uniform_and_independent_of_row_order(spark, both_plans):
    df = spark.range(20_030).withColumn("large", col("id") < 20_000)
    sample = collect_sorted_rows(sample_rows(df, ["id"], 1500, by=["large"]))
    sampled_ids = [row_id for row_id, in_large_group in sample if in_large_group]
    assert (len(set(sampled_ids)), len(sample)) == (1500, 1530)
    assert abs(np.mean(sampled_ids) - 10_000) < 4 * 20_000 / np.sqrt(12 * 1500)
    assert (
        collect_sorted_rows(sample_rows(df.repartition(3), ["id"], 1500, by=["large"]))
        == sample
    )


@pytest.mark.parametrize("fetched_bytes", [0, 2**40])
def test_cross_products_match_gram_matrix_with_intercept(
    table, monkeypatch, fetched_bytes
):
    monkeypatch.setattr("nightrate.operators.matrices.MAX_FETCHED_BYTES", fetched_bytes)
    values = np.random.default_rng(2).normal(size=(300, 200))
    actual = cross_products(table("x array<double>", zip(values)), col("x"), 200)
    design_matrix = np.column_stack([np.ones(300), values])
    np.testing.assert_allclose(actual, design_matrix.T @ design_matrix, atol=1e-10)


@pytest.mark.parametrize("pending_bytes", [0, 2**40])
def test_sum_by_key_is_independent_of_flush_threshold(
    spark, table, monkeypatch, pending_bytes
):
    monkeypatch.setattr("nightrate.operators.matrices.MAX_PENDING_BYTES", pending_bytes)
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 40, 300)
    values = rng.normal(size=(300, 3))
    df = table("key bigint, x array<double>", zip(keys, values, strict=True))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = sum_by_key(
            df, (50, 3), lambda batch: (batch["key"].to_numpy(), to_matrix(batch["x"]))
        )
    np.testing.assert_allclose(actual, np.eye(50)[keys].T @ values, atol=1e-12)


def test_sum_by_key_processes_batches_in_chunks(spark):
    def compute_terms(batch):
        return batch["id"].to_numpy() % 3, np.tile(
            [1.0, len(batch) > CHUNK_ROWS], (len(batch), 1)
        )

    assert (
        sum_by_key(spark.range(9_000, numPartitions=1), (3, 2), compute_terms).tolist()
        == [[3_000, 0]] * 3
    )


def test_packed_columns_are_selected_by_name(table):
    packed_df = pack(
        table("id int, a int, b int", [(1, 5, None)]), ["a", "b"], "both", "int"
    )
    assert packed_df.select(
        select_elements(packed_df, "both", ["absent", "b", "a"])
    ).first()[0] == [0, 0, 5]
    assert unpack(packed_df, "both").first().asDict() == {"id": 1, "a": 5, "b": 0}


def test_union_and_conform_to_schema_fill_missing_columns_with_nulls(table):
    union_df = union_by_name(
        [table("a int, b int", [(1, 2)]), table("c int, a int", [(3, 4)])]
    )
    assert collect_sorted_rows(
        conform_to_schema(union_df, {"a": "string", "c": "int", "d": "int"})
    ) == [("1", None, None), ("4", 3, None)]


def test_large_results_are_not_silently_truncated(spark):
    large_df = spark.range(sizing.LOCAL_ROWS + 5)
    assert sizing.materialize_summary(large_df).count() == sizing.LOCAL_ROWS + 5
    with pytest.raises(sizing.TooManyRowsError):
        sizing.collect_bounded(large_df, 10, "rows")


def test_scratch_scope_deletes_only_tables_created_by_it_or_its_threads(spark):
    def exists_in_storage(df):
        return storage.exists(spark, df.inputFiles()[0])

    outer_df = sizing.materialize(spark.range(1))
    with storage.scratch_scope():
        inner_dfs = [
            sizing.materialize(outer_df),
            *run_concurrently(spark, lambda: sizing.materialize(outer_df)),
        ]
        assert all(map(exists_in_storage, inner_dfs))
    assert [exists_in_storage(df) for df in (outer_df, *inner_dfs)] == [
        True,
        False,
        False,
    ]
