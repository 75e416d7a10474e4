"""Deterministic random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from nightrate.operators.joins import lookup_join
from nightrate.operators.ranking import with_running_total, top_k_per_group

SEED = 42


def seeded_hash(*keys: str | Column, seed: int = SEED) -> Column:
    """Return a non-negative pseudorandom bigint that depends only on the keys and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 1)


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample `sample_size` rows per group uniformly without replacement, keeping all rows of smaller groups.

    Selects the rows with the lowest hashes, so the result doesn't depend on row order. Bucketing the hashes by
    bit length gives a cutoff, so only about twice `sample_size` rows per group need to be sorted.
    """
    hashed_df = df.withColumn("_draw", seeded_hash(*key_cols, seed=seed))
    hashed_df = hashed_df.withColumn(
        "_band", struct(*by, floor(log2(col("_draw") + 1.0)).alias("_digits"))
    )
    buckets_df = with_running_total(
        hashed_df.groupBy(*by, "_band").count(),
        by,
        ["_band._digits"],
        col("count"),
        "_through",
    )
    selected_buckets_df = buckets_df.filter(
        col("_through") - col("count") < sample_size
    ).select("_band")
    candidates_df = lookup_join(hashed_df, selected_buckets_df, ["_band"], "left_semi")
    return top_k_per_group(
        candidates_df, by, ["_draw", *key_cols], sample_size, "_rank"
    ).select(df.columns)
