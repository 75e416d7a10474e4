"""Tests that sketches and samples stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from nightrate.columns import NUMERIC_FEATURES
from nightrate.functions.grid import cell_index_columns
from nightrate.listings import amenities
from nightrate.listings.features import with_interaction_features
from nightrate.operators.sketches import approx_frequent_items
from nightrate.queries import cleaning, features, ingest, inputs, market


def assert_near_rank(estimate, values, probability):
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_feature_quantiles(spark, small):
    exact = (
        with_interaction_features(inputs.linked_listings(spark, small.root))
        .select(*NUMERIC_FEATURES)
        .toPandas()
    )
    estimates = features.approx_feature_quantiles(spark, small.root).collect()
    assert sorted(row.feature for row in estimates) == sorted(NUMERIC_FEATURES)
    for row in estimates:
        values = exact[row.feature]
        assert (row.n_values, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_rank(estimate, values, probability)


def test_approx_neighbourhood_centres(spark, small):
    group_keys = ["city", "neighbourhood_cleansed"]
    neighbourhoods = (
        small.read("listings")
        .select(*group_keys, "latitude", "longitude")
        .toPandas()
        .groupby(group_keys)
    )
    centres = market.approx_neighbourhood_centres(spark, small.root).collect()
    assert len(centres) == neighbourhoods.ngroups
    for row in centres:
        assert_near_rank(
            row.median_latitude, neighbourhoods.get_group(row[:2]).latitude, 0.5
        )
        assert_near_rank(
            row.median_longitude, neighbourhoods.get_group(row[:2]).longitude, 0.5
        )


def test_approx_distinct_counts(spark, small):
    keys = ("id", "market"), ("host_id",), ("cell_lat", "cell_lon")
    count_exprs = [F.count("*"), *(count_distinct(*key) for key in keys)]
    raw_df = small.read("listings_raw").withColumns(
        {**cell_index_columns(), "market": col("city")}
    )
    exact = {
        row.city or "Overall": row[1:]
        for row in raw_df.rollup("city").agg(*count_exprs).collect()
    }
    estimates = {
        row.scope: row[1:]
        for row in ingest.approx_distinct_counts(spark, small.root).collect()
    }
    assert estimates == {
        scope: pytest.approx(values, rel=0.03) for scope, values in exact.items()
    }


def test_approx_common_amenities(spark, small):
    raw_df = small.read("listings_raw")
    n = raw_df.count()
    exact = dict(
        amenities.build_vocabulary(raw_df, min_share=0).drop("column_name").collect()
    )
    estimates = dict(cleaning.approx_common_amenities(spark, small.root).collect())
    assert {
        tag for tag, count in exact.items() if count >= math.floor(0.01 * n)
    } <= set(estimates)
    assert all(
        math.floor(0.008 * n) <= count <= exact[tag] <= count + 0.001 * n
        for tag, count in estimates.items()
    )


def test_approx_frequent_items_finds_item_rare_in_most_batches(spark):
    items = expr(
        "array(string(id), if(id < 365 or id >= 5000 and id % 1000 = 0, 'uneven', 'common'))"
    )
    estimates = dict(
        approx_frequent_items(
            spark.range(0, 40_000, numPartitions=8), items, 0.01, 0.001
        ).collect()
    )
    assert estimates == {"common": 39_600, "uneven": pytest.approx(400, abs=40)}


def test_listing_samples_are_representative(spark, small):
    listings = (
        small.read("listings")
        .select("city", "id", "log_price", "latitude", "longitude")
        .toPandas()
    )
    sample = market.listing_sample(spark, small.root).toPandas()
    assert len(sample.merge(listings, on=["city", "id", "log_price"])) == 3000
    assert (
        abs(sample.log_price.mean() - listings.log_price.mean())
        < 4 * sample.log_price.sem()
    )

    sample_sizes = (
        market.map_sample_per_city(spark, small.root)
        .toPandas()
        .dropna()
        .groupby("city")
        .size()
    )
    assert sample_sizes.equals(
        listings.dropna().groupby("city").size().clip(upper=2000)
    )
