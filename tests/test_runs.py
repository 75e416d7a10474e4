"""Tests for reports, multi-job runs and the CLI."""

import logging

import pytest

from nightrate import cli
from nightrate.plans import reports
from nightrate.queries import market, market_sql
from nightrate.sources.tables import TableFolder
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture
def queries_write_to_out(out, monkeypatch):
    """Redirect the built-in queries to the test's output directory so that a second call resumes the first run."""
    monkeypatch.setattr(TableFolder, "fresh", lambda *_: out)


def stop(*_):
    raise InterruptedError


def test_market_analysis_writes_all_sections_and_overwrites_previous_run(
    tiny, out, caplog
):
    row_counts = dict(
        reports.market_analysis(
            tiny.read("listings"), tiny.read("score_cache"), out
        ).collect()
    )
    assert len(row_counts) == 31
    assert row_counts == {name: out.read(name).count() for name in row_counts}
    assert_same_rows(
        out.read("price_boxes"), run_duckdb_sql(tiny.root, market_sql.PRICE_BOXES)
    )
    assert_same_rows(
        out.read("score_boxes"), run_duckdb_sql(tiny.root, market_sql.SCORE_BOXES)
    )

    counts_without_scores = dict(
        reports.market_analysis(
            tiny.read("listings").filter("city = 'la'"), None, out
        ).collect()
    )
    assert "score cache" in caplog.text
    assert len(counts_without_scores) == 21
    assert (
        counts_without_scores["city_price_tukey"],
        counts_without_scores["city_density_curves"],
    ) == (0, 101)
    assert all(
        out.read(name).isEmpty()
        for name in row_counts.keys() - counts_without_scores.keys()
    )


def test_explorer_tables_cover_every_city(spark, tiny):
    row_counts = {
        (section, city): n
        for section, city, n in market.refresh_explorer_tables(
            spark, tiny.root
        ).collect()
    }
    assert len(row_counts) == 18
    assert (
        row_counts["city_price_histogram", "chi"],
        row_counts["city_density_curves", "la"],
    ) == (60, 404)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: nightrate" in capsys.readouterr().out


def test_cli_collect_scores(tiny, out, caplog):
    base_args = ["collect-scores", "--cache", out.path("score_cache"), "--listings"]
    with pytest.raises(SystemExit, match="There is no table"):
        cli.main([*base_args, out.path("absent"), "--dry-run"])
    with caplog.at_level(logging.INFO, "nightrate"):
        cli.main([*base_args, tiny.path("listings"), "--dry-run"])
    assert "cells are pending" in caplog.text
    assert not out.has("score_cache")
    cli.main(
        [
            *base_args,
            tiny.path("listings"),
            "--responses",
            tiny.path("score_responses"),
            "--budget",
            "7",
        ]
    )
    assert out.read("score_cache").count() == 7


def test_cli_quote(tiny, out):
    cli.main(["quote", "--data", tiny.root, "--models", tiny.root, "--out", out.root])
    assert out.read("quotes").count() > 0
