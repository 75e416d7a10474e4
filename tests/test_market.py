"""Tests for market tables and model features, using small inputs with hand-computed results."""

import hashlib
import math

import pytest
from pyspark.sql.functions import lit

from nightrate.columns import INTERACTION_FEATURES
from nightrate.listings import scatter
from nightrate.listings.features import with_interaction_features, with_train_test_split
from tests.support import collect_sorted_rows

SCORED_LISTING_SCHEMA = "city string, walkscore double, transit_score double, bike_score double, log_price double"


def test_scatter_points_count_all_listings_and_skip_cities_with_too_few_rows(table):
    rows = (
        [("la", 1, 2, 3, 5)] * 10 + [("chi", 1, 2, 3, 5)] * 9 + [("chi", 1, None, 3, 6)]
    )
    extra_columns = (
        "if(city = 'la', 'Hotel room', 'Tent') room_type",
        "0 host_is_superhost",
        "0 review_scores_rating",
    )
    assert collect_sorted_rows(
        scatter.build_price_scatter_points(
            table(SCORED_LISTING_SCHEMA, rows).selectExpr("*", *extra_columns)
        )
    ) == [
        ("bike_score", "la", 3, 5, 10),
        ("rating_by_room_type", "Hotel room", 0, 5, 10),
        ("rating_by_superhost", "Non-superhost", 0, 5, 19),
        ("rating_by_superhost", "Non-superhost", 0, 6, 1),
        ("transit_score", "la", 2, 5, 10),
        ("walkscore", "la", 1, 5, 10),
    ]


def test_train_test_split_uses_md5_of_key(table):
    for row in with_train_test_split(
        table("city string, id bigint", [("nyc", 2**60 + n) for n in range(30)])
    ).collect():
        key_hash = int(
            hashlib.md5(f"42:split:nyc:{row.id}".encode()).hexdigest()[:15], 16
        )
        assert (row.is_test, row.fold) == (
            (False, key_hash // 5 % 5) if key_hash % 5 else (True, None)
        )


def test_interaction_features_multiply_expected_columns(spark):
    primes = {
        "bedrooms": 2,
        "accommodates": 3,
        "review_scores_rating": 5,
        "host_is_superhost": 7,
        "amenity_count": 11,
    }
    primes |= {
        "years_as_host": 13,
        "bathrooms": 17,
        "availability_365": 19,
        "reviews_per_month": 23,
    }
    listing_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in primes.items())
    )
    assert collect_sorted_rows(
        with_interaction_features(listing_df), *INTERACTION_FEATURES
    ) == [(6, 35, 33, None, 91, 51, 55, 437)]
