"""Tests that filtering on a parsed price avoids redundant parsing."""

from pyspark.sql.functions import col

from nightrate.functions.parsing import parse_price
from tests.support import collect_sorted_rows


def test_price_filter_parses_once_per_predicate(table, out):
    # Synthetic test data, including malformed prices.
    raw_prices = ["$1,250.00", " 7 ", "1e999", "-1e999", "12d", "NaN", "", None]
    raw_df = out.write("raw", table("price string", [(price,) for price in raw_prices]))
    parsed_df = raw_df.select(parse_price(col("price")).alias("usd"))
    assert collect_sorted_rows(parsed_df) == [(None,)] * 6 + [(7.0,), (1250.0,)]
    # Allow one parse each for the null check, the comparison and the projection.
    assert (
        parsed_df.filter("usd > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract")
        <= 3
    )
