"""The holdout split that all models share, and the interaction features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, conv, expr, lit, md5, substring, when

from nightrate.columns import (
    LISTING_KEY,
    PACKED_COMPONENTS,
    PACKED_INDICATORS,
    INTERACTION_FEATURES,
    components,
    indicators,
)
from nightrate.listings.mobility import join_mobility_scores
from nightrate.operators.packing import pack, unpack
from nightrate.operators.reshape import add_missing_columns
from nightrate.operators.sampling import SEED

TEST_SPLIT_MODULUS = 5
N_FOLDS = 5


def with_train_test_split(listings: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `is_test` for about a fifth of the listings, and a `fold` from 0 to 4 for the others.

    Both come from an MD5 hash of the listing's key, so they never change as listings come and go, and any
    other tool can reproduce them.
    """
    digest = md5(
        concat_ws(
            ":",
            lit(f"{seed}:split"),
            *(col(name).cast("string") for name in LISTING_KEY),
        )
    )
    hashed = listings.withColumn(
        "_hash", conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    )
    is_test = col("_hash") % TEST_SPLIT_MODULUS == 0
    fold = expr(f"int(_hash div {TEST_SPLIT_MODULUS} % {N_FOLDS})")
    return hashed.withColumns({"is_test": is_test, "fold": when(~is_test, fold)}).drop(
        "_hash"
    )


def get_training_rows(split: DataFrame) -> DataFrame:
    """The rows that models may learn from."""
    return split.filter(~col("is_test"))


def get_holdout_rows(split: DataFrame) -> DataFrame:
    """The rows that are held back to evaluate models."""
    return split.filter(col("is_test"))


def with_interaction_features(frame: DataFrame) -> DataFrame:
    """Add the eight interaction features. A null or absent factor gives null."""
    factors = {
        factor: "double" for pair in INTERACTION_FEATURES.values() for factor in pair
    }
    products = (
        f"double({left}) * double({right}) as {name}"
        for name, (left, right) in INTERACTION_FEATURES.items()
    )
    return add_missing_columns(frame, factors).selectExpr("*", *products)


def pack_amenities(frame: DataFrame) -> DataFrame:
    """`frame` with its indicator and component columns, if it has any, packed as models read them."""
    packed = pack(frame, sorted(indicators(frame.columns)), PACKED_INDICATORS, "int")
    return pack(packed, components(frame.columns), PACKED_COMPONENTS, "double")


def unpack_amenities(frame: DataFrame) -> DataFrame:
    """`frame` with a column for each indicator and component, as tables are stored."""
    return unpack(unpack(frame, PACKED_INDICATORS), PACKED_COMPONENTS)


def with_model_features(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Listings with packed indicators, scores, products and split: every feature that needs no fitting."""
    return with_train_test_split(
        with_interaction_features(join_mobility_scores(pack_amenities(listings), cache))
    )


def build_holdout_features(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """`with_model_features` for the holdout listings, which are picked out before any join."""
    return with_model_features(get_holdout_rows(with_train_test_split(listings)), cache)
