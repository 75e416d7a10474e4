"""Shared test fixtures."""

import pytest

from nightrate.operators.sizing import SMALL_TABLE_BYTES, SMALL_TABLE_SETTING
from nightrate.session import build_session, session_setting
from nightrate.sources.tables import TableFolder, create_local_dataframe
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimising compiler would take more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["direct", "distributed"])
def both_plans(request, spark):
    """Run a test once with small-table query plans and once with large-table query plans."""
    with session_setting(
        spark,
        SMALL_TABLE_SETTING,
        str(SMALL_TABLE_BYTES if request.param == "direct" else 0),
    ):
        yield


@pytest.fixture
def distributed_plans(spark):
    """Force distributed query plans by setting the small-table threshold to zero."""
    with session_setting(spark, SMALL_TABLE_SETTING, "0"):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, list(rows), schema)


@pytest.fixture
def out(spark, tmp_path):
    """Return an empty output folder."""
    return TableFolder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def tiny(spark):
    """Return the smallest test dataset."""
    return TableFolder(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def small(spark):
    """Return a test dataset with enough rows for estimation and sampling."""
    return TableFolder(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def feature_folder(spark, tmp_path_factory):
    return TableFolder(spark, str(tmp_path_factory.mktemp("features")))
