"""Small corpus fixtures for the text operator tests."""

import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks because load from Spark makes per-example run times unreliable.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "count",
    "key",
    "bucket",
    "row",
    "ids",
    "length",
    "spans",
    "component",
    "id",
    "window",
    "toxic",
)


@pytest.fixture
def corpus(table):
    """Return a factory that builds a multi-partition corpus with conflicting column names from (doc_id, text) pairs."""

    def build_corpus(rows):
        schema = ", ".join(
            [
                "doc_id long, text string",
                *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES),
            ]
        )
        return table(
            schema, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
        ).repartition(3)

    return build_corpus
