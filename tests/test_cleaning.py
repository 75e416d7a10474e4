"""Tests for listing validation and cleaning, using hand-written rows."""

import pytest

from nightrate.columns import indicators
from nightrate.listings import amenities, cleaning
from tests.support import collect_sorted_rows

MINIMAL_LISTING_SCHEMA = "ingest_seq bigint, city string, id bigint, price string, accommodates bigint, room_type string"


def test_room_count_imputation_falls_back_to_global_median_of_observed_values(table):
    df = table(
        "room_type string, beds double",
        [("A", 1), ("A", 2), ("A", None), ("B", 5), ("C", None), (None, None)],
    )
    impute = cleaning.fit_numeric_imputer(df)
    assert collect_sorted_rows(impute(df)) == [
        (None, 2),
        ("A", 1),
        ("A", 1.5),
        ("A", 2),
        ("B", 5),
        ("C", 2),
    ]


def test_property_type_ties_are_broken_by_name(table):
    df = table(
        "room_type string, property_type string",
        [(None, value) for value in ("b", "b", "a", "C", None)],
    )
    transform = cleaning.fit_categories(df, kept_property_types=2)
    assert collect_sorted_rows(transform(df), "property_type") == [
        ("C",),
        ("Other",),
        ("Other",),
        ("b",),
        ("b",),
    ]


def test_vocabulary_counts_duplicate_tags_within_a_listing(table):
    df = table(
        "amenities string", [('["Pool", "pool"]',), ('["Gym"]',), *[(None,)] * 248]
    )
    assert collect_sorted_rows(amenities.build_vocabulary(df)) == [
        ("pool", 2, "amenity_pool")
    ]


def test_colliding_tags_get_unique_column_names(table):
    df = table(
        "id int, amenities string",
        [(1, '["wi fi", "count"]'), (2, '["wi-fi", "wi fi 2", "it\'s ${x}"]')],
    )
    tag_to_column = amenities.indicator_names(amenities.build_vocabulary(df))
    assert tag_to_column == {
        "count": "amenity_count_2",
        "it's ${x}": "amenity_it_s_x",
        "wi fi": "amenity_wi_fi",
        "wi fi 2": "amenity_wi_fi_2",
        "wi-fi": "amenity_wi_fi_3",
    }
    encoded_df = amenities.with_indicators(
        amenities.with_common_amenities(df, tag_to_column), tag_to_column
    )
    assert collect_sorted_rows(
        encoded_df, "id", "amenity_count", *tag_to_column.values()
    ) == [(1, 2, 1, 0, 1, 0, 0), (2, 3, 0, 1, 0, 1, 1)]


def test_error_names_missing_required_column(table):
    with pytest.raises(ValueError, match="accommodates"):
        cleaning.clean(table("city string, price string, room_type string", []))
