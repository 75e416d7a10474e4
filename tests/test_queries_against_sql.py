"""Tests that queries with reference SQL match DuckDB, regardless of the plan chosen for the table size."""

import importlib
import pkgutil
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightrate import queries
from nightrate.operators.sizing import SMALL_TABLE_SETTING
from nightrate.queries import cleaning, features, ingest, market, serving, statistics
from tests.support import assert_same_rows, run_duckdb_sql

HOT_KEYS = {
    "listings_raw": ["city", "id"],
    "listings": ["latitude", "longitude", "neighbourhood_cleansed"],
    "score_responses": ["cell_lat", "cell_lon"],
}
REDELIVERED_TABLES = ("score_responses", "quote_requests")


def find_queries_with_sql() -> dict:
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            query_attrs = vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            )
            sql_attrs = vars(importlib.import_module(module.name))
            names = (
                name
                for name in query_attrs
                if name.islower() and name[0] != "_" and name.upper() in sql_attrs
            )
            queries_by_name |= {
                name: (query_attrs[name], sql_attrs[name.upper()]) for name in names
            }
    return queries_by_name


QUERIES_WITH_SQL = find_queries_with_sql()
# Remaining batch queries that return exact results and do not train a model.
QUERIES_WITHOUT_SQL = {
    query.__name__: query
    for query in (
        ingest.ingest_snapshots,
        ingest.snapshot_schema_audit,
        cleaning.snapshots_to_clean_table,
        market.market_analysis_report,
        market.refresh_explorer_tables,
        market.listing_sample,
        market.map_sample_per_city,
        market.walkscore_price_scatter,
        statistics.price_correlation_tests,
        statistics.superhost_welch_test,
        statistics.walkability_tier_anova,
        statistics.walkability_tier_tukey,
        statistics.city_price_anova,
        statistics.city_price_tukey,
        features.build_feature_table,
        features.amenity_pca_spectrum,
        features.amenity_pca_loadings,
        serving.forest_permutation_importance,
        serving.boosted_attributions,
        serving.attribution_summary,
        serving.comparable_listings,
    )
}


@cache
def expected(folder, name):
    return run_duckdb_sql(folder, QUERIES_WITH_SQL[name][1])


def test_discovers_queries_with_reference_sql():
    assert len(QUERIES_WITH_SQL) >= 70


@pytest.mark.parametrize(
    "name",
    ["price_fences", "link_mobility_scores", "backfill_score_cache", "category_counts"],
)
def test_distributed_plan_matches_reference_sql_on_larger_tables(
    spark, distributed_plans, small, name
):
    assert_same_rows(
        QUERIES_WITH_SQL[name][0](spark, small.root), expected(small.root, name)
    )
