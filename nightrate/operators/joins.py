"""Lookup joins for large tables whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from nightrate.operators.sizing import (
    LOCAL_ROWS,
    is_small,
    ensure_size_estimate,
    materialize_summary,
)

ROWS_PER_SALT = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` (one row per key), using a broadcast join if it is small and a salted join otherwise.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Null keys never match.
    """
    lookup_df = ensure_size_estimate(lookup_df)
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join that salts each hot key of `df` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. At most LOCAL_ROWS keys count as hot; any other key holds
    too small a fraction of the rows to matter and is joined unsalted. The salt comes from the input partition ID,
    which distributes even identical rows and is stable across task retries.
    """
    key_counts_df = (
        df.groupBy(xxhash64(*keys).alias("_key"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    hot_keys_df = key_counts_df.orderBy(desc("count"), "_key").limit(LOCAL_ROWS)
    salt_counts_df = materialize_summary(
        hot_keys_df.select(
            "_key", ceil(col("count") / rows_per_salt).cast("int").alias("_salts")
        )
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(salt_counts_df), "_key", "left"
        )
        return joined_df.drop("_key").fillna({"_salts": 1})

    # Equal keys only produce the same hash if they have the same type on both sides.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    salted_df = with_salt_count(df).withColumn(
        "_salt", spark_partition_id() % col("_salts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    # Without the hint Spark may broadcast `df`, whose size it badly underestimates after an explode.
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
