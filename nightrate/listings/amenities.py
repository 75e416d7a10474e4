"""Build a vocabulary of common amenities and use it to multi-hot encode listings."""

import math
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode_outer,
    expr,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType

from nightrate.columns import NUMERIC_FEATURES, indicators
from nightrate.functions.arrays import to_lists
from nightrate.functions.expressions import quoted, text_literal
from nightrate.functions.tags import parse_tags, tag_column_name
from nightrate.operators.sizing import collect_bounded, spread
from nightrate.operators.sketches import approx_frequent_items

MIN_TAG_FREQUENCY = 0.01
APPROXIMATE_ERROR = 0.001
# A 1% minimum frequency bounds the vocabulary at about 100 times the average list length, regardless of row count.
MAX_INDICATORS = 20_000


def with_amenity_tags(df: DataFrame) -> DataFrame:
    """Parse `amenities` into an array of tags. No-op if the column is already an array."""
    is_parsed = isinstance(df.schema["amenities"].dataType, ArrayType)
    return (
        df
        if is_parsed
        else spread(df).withColumn("amenities", parse_tags(col("amenities")))
    )


def count_tags(df: DataFrame) -> DataFrame:
    """Return (tag, n_occurrences) for every tag."""
    tags_df = with_amenity_tags(df.select("amenities")).select(
        explode_outer("amenities").alias("tag")
    )
    return (
        tags_df.groupBy("tag")
        .agg(F.count("tag").alias("n_occurrences"))
        .filter(col("n_occurrences") > 0)
    )


def build_vocabulary(df: DataFrame, min_share: float = MIN_TAG_FREQUENCY) -> DataFrame:
    """Return (tag, n_occurrences, column_name) for tags that occur at least floor(`min_share` * rows) times."""
    frequent_tags = count_tags(df).filter(
        col("n_occurrences") >= math.floor(min_share * df.count())
    )
    return frequent_tags.withColumn("column_name", tag_column_name(col("tag")))


def build_approx_vocabulary(
    df: DataFrame,
    min_share: float = MIN_TAG_FREQUENCY,
    error: float = APPROXIMATE_ERROR,
) -> DataFrame:
    """Return (tag, n_occurrences) for a superset of the tags from `build_vocabulary`.

    Each count is underestimated by at most `error` * rows.
    """
    frequent_tags = approx_frequent_items(
        spread(df.select("amenities")), parse_tags(col("amenities")), min_share, error
    )
    return frequent_tags.withColumnRenamed("item", "tag")


def indicator_names(vocabulary_df: DataFrame) -> dict[str, str]:
    """Map each tag from `build_vocabulary` to a unique column name. Collisions get `_2`, `_3`, etc. in tag order."""
    vocabulary = (
        collect_bounded(vocabulary_df, MAX_INDICATORS, "common amenities")
        .sort_by("tag")
        .to_pydict()
    )
    base_names = set(vocabulary["column_name"])
    used_names, tag_to_col = set(NUMERIC_FEATURES), {}
    for tag, name in zip(vocabulary["tag"], vocabulary["column_name"], strict=True):
        if name in used_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                c for c in candidates if c not in used_names and c not in base_names
            )
        used_names.add(name)
        tag_to_col[tag] = name
    return tag_to_col


def with_common_amenities(df: DataFrame, tag_to_col: Mapping[str, str]) -> DataFrame:
    """Replace `amenities` with `amenity_count` (counting all items) and a sorted `common_amenities` array.

    The array's column metadata maps each indicator column to its tag, so saved tables are self-describing.
    """
    is_common = (
        f"tag in ({', '.join(map(text_literal, tag_to_col))})"
        if tag_to_col
        else "false"
    )
    common_tags = sort_array(
        array_distinct(expr(f"filter(amenities, tag -> {is_common})"))
    )
    annotated = common_tags.alias(
        "common_amenities",
        metadata={"tags": {name: tag for tag, name in tag_to_col.items()}},
    )
    counted_df = (
        with_amenity_tags(df)
        .drop("common_amenities")
        .withColumn("amenity_count", size("amenities"))
    )
    return counted_df.select("*", annotated).drop("amenities")


def with_indicators(df: DataFrame, tag_to_col: Mapping[str, str]) -> DataFrame:
    """Multi-hot encode `common_amenities`, adding one 0/1 column for each tag in `tag_to_col`."""
    return _with_membership_flags(
        df, col("common_amenities"), {name: tag for tag, name in tag_to_col.items()}
    )


def indicator_tags(listings: DataFrame) -> dict[str, str | None]:
    """Map each indicator column to its tag, or to None if the column metadata has no entry for it."""
    metadata = (
        listings.schema["common_amenities"].metadata
        if "common_amenities" in listings.columns
        else {}
    )
    return {
        name: metadata.get("tags", {}).get(name)
        for name in indicators(listings.columns)
    }


def with_indicators_for_tags(
    df: DataFrame, col_to_tag: Mapping[str, str | None]
) -> DataFrame:
    """Replace `amenities` with `amenity_count` and the columns from `indicator_tags`, regardless of frequency in `df`.

    A column whose tag is unknown matches any tag that normalises to its name.
    """
    encoded_df = with_amenity_tags(df).withColumn("amenity_count", size("amenities"))
    encoded_df = _with_membership_flags(
        encoded_df,
        col("amenities"),
        {name: tag for name, tag in col_to_tag.items() if tag is not None},
    )
    unmapped_cols = {name: name for name, tag in col_to_tag.items() if tag is None}
    return _with_membership_flags(
        encoded_df, transform("amenities", tag_column_name), unmapped_cols
    ).drop("amenities")


def _with_membership_flags(
    df: DataFrame, items: Column, col_to_value: Mapping[str, str]
) -> DataFrame:
    """Add a 0/1 column for each entry in `col_to_value`, indicating whether the `items` array contains its value."""
    if not col_to_value:
        return df
    bit_index = {
        value: i for i, value in enumerate(dict.fromkeys(col_to_value.values()))
    }
    n_words = math.ceil(len(bit_index) / 64)

    def to_bitmask(list_array: pa.Array) -> pa.Array:
        """Encode each list as a bitmask, so each item is looked up once instead of compared with every value."""
        indexes = (
            pc.index_in(list_array.flatten(), pa.array(list(bit_index)))
            .fill_null(-1)
            .to_numpy()
        )
        row_indexes = np.arange(len(list_array)).repeat(
            list_array.value_lengths().fill_null(0).to_numpy()
        )
        flags = np.zeros((len(list_array), 64 * n_words), bool)
        flags[row_indexes[indexes >= 0], indexes[indexes >= 0]] = True
        words = to_lists(np.packbits(flags, axis=1, bitorder="little").view("<i8"))
        return pa.ListArray.from_arrays(
            words.offsets, words.values, mask=list_array.is_null()
        )

    flags = (
        f"int(shiftright(_bits[{bit_index[value] // 64}], {bit_index[value] % 64}) & 1) as {quoted(name)}"
        for name, value in col_to_value.items()
    )
    return df.withColumn(
        "_bits", arrow_udf(to_bitmask, "array<bigint>")(items)
    ).selectExpr("* except (_bits)", *flags)
