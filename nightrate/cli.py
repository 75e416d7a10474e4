"""Command-line interface. Each subcommand is a function whose parameters after `spark` become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from nightrate.listings.mobility import API_CALL_BUDGET
from nightrate.models.store import BOOSTED, SavedModel, load_model, load_models
from nightrate.plans import backtest as backtest_job
from nightrate.plans import clean as clean_job
from nightrate.plans import collect_scores as collector
from nightrate.plans import ingest as ingest_job
from nightrate.plans import rebuild as runs
from nightrate.plans import reports, serving
from nightrate.plans.features import FeatureTable, build_features
from nightrate.queries import inputs
from nightrate.session import build_session
from nightrate.sources.score_cache import ScoreCache
from nightrate.sources.tables import TableFolder, export_csv, read_table
from nightrate.streaming import feeds
from nightrate.streaming import listings as listing_streams
from nightrate.streaming import quotes as quote_streams
from nightrate.streaming import scores as score_streams

OPTION_HELP = {
    "landing": "folder of deliveries, each a folder of snapshot files",
    "raw": "raw listings, as Parquet or CSV",
    "data": "folder of input tables, each named <table>.parquet",
    "out": "folder for the job's tables",
    "listings": "cleaned listings table",
    "cache": "score cache folder; created if absent",
    "responses": "log of calls to the score service",
    "budget": "cells to add per run",
    "dry_run": "only count the pending cells",
    "backfill": "do as many runs as it takes",
    "features": "output folder of the features command",
    "family": "kind of model",
    "models": "folders of saved models",
    "job": "streaming job",
    "feed": "folder in which new Parquet files appear",
    "files_per_batch": "most files per micro-batch",
}


def ingest(spark: SparkSession, landing: str, out: str) -> None:
    """Ingest CSV snapshots from the landing folder into the listings_raw table."""
    ingest_job.ingest(landing, TableFolder(spark, out))


def export(spark: SparkSession, raw: str, out: str) -> None:
    """Export raw listings as CSV, partitioned by city."""
    export_csv(
        clean_job.read_raw(spark, raw), "city", TableFolder(spark, out), "city_csv"
    )


def clean(spark: SparkSession, raw: str, out: str) -> None:
    """Clean raw listings and write the listings table."""
    clean_job.clean(raw, TableFolder(spark, out))


def collect_scores(
    spark: SparkSession,
    listings: str,
    cache: str,
    responses: str = "",
    budget: int = API_CALL_BUDGET,
    dry_run: bool = False,
    backfill: bool = False,
) -> None:
    """Update the score cache with API responses for uncached grid cells."""
    listings_df = read_table(spark, listings)
    score_cache = ScoreCache(spark, cache)
    if dry_run:
        collector.dry_run(listings_df, score_cache)
    elif not responses:
        raise SystemExit("--responses is needed unless --dry-run is given.")
    else:
        update_cache = collector.backfill if backfill else collector.refresh
        update_cache(listings_df, read_table(spark, responses), score_cache, budget)


def features(spark: SparkSession, data: str, out: str) -> None:
    """Build the training table from listings and score_cache."""
    build_features(
        inputs.listings(spark, data),
        inputs.score_cache(spark, data),
        TableFolder(spark, out),
    )


def analyse(spark: SparkSession, data: str, out: str) -> None:
    """Write the market analysis tables."""
    cache = TableFolder(spark, data).read_optional("score_cache")
    reports.market_analysis(
        inputs.listings(spark, data), cache, TableFolder(spark, out)
    )


def explorer(spark: SparkSession, data: str, out: str) -> None:
    """Write the market explorer tables."""
    cache = TableFolder(spark, data).read_optional("score_cache")
    reports.explorer_tables(
        inputs.listings(spark, data), cache, TableFolder(spark, out)
    )


def train(
    spark: SparkSession,
    family: Literal["linear", "forest", "boosted"],
    features: str,
    out: str,
) -> None:
    """Tune, evaluate and save one family of price models."""
    runs.TRAINERS[family](
        FeatureTable.load(TableFolder(spark, features)), TableFolder(spark, out)
    )


def score(spark: SparkSession, data: str, models: list[str], out: str) -> None:
    """Score all listings with each saved model."""
    listings = inputs.listings(spark, data)
    cache = inputs.score_cache(spark, data)
    serving.score_listings(
        listings, cache, _load_saved_models(spark, models), TableFolder(spark, out)
    )


def compare(spark: SparkSession, data: str, models: list[str], out: str) -> None:
    """Compare the saved models on the holdout listings."""
    listings = inputs.listings(spark, data)
    cache = inputs.score_cache(spark, data)
    serving.compare_models(
        listings, cache, _load_saved_models(spark, models), TableFolder(spark, out)
    )


def backtest(spark: SparkSession, data: str, raw: str, out: str) -> None:
    """Train a ridge model on the stored listings and test it on a new raw snapshot."""
    listings = inputs.listings(spark, data)
    cache = inputs.score_cache(spark, data)
    backtest_job.backtest(
        listings, clean_job.read_raw(spark, raw), cache, TableFolder(spark, out)
    )


def quote(spark: SparkSession, data: str, models: list[str], out: str) -> None:
    """Generate price quotes for the logged requests."""
    requests = inputs.load_table(spark, data, "quote_requests")
    listings = inputs.listings(spark, data)
    serving.answer_requests(
        requests, listings, _load_saved_models(spark, models), TableFolder(spark, out)
    )


def ingest_and_clean(spark: SparkSession, landing: str, out: str) -> None:
    """Ingest snapshots and clean the listings; resumes interrupted runs."""
    runs.snapshots_to_listings(landing, TableFolder(spark, out))


def raw_to_model(spark: SparkSession, data: str, out: str) -> None:
    """Run the pipeline from listings_raw to a saved ridge model; resumes interrupted runs."""
    runs.raw_to_ridge_model(TableFolder(spark, data), TableFolder(spark, out))


def rebuild(spark: SparkSession, landing: str, data: str, out: str) -> None:
    """Run all batch jobs from snapshot ingestion to quotes; resumes interrupted runs."""
    runs.rebuild_everything(landing, TableFolder(spark, data), TableFolder(spark, out))


def stream(
    spark: SparkSession,
    job: Literal[
        "ingest",
        "first-seen",
        "price-stats",
        "pending-cells",
        "score-cache",
        "usage",
        "quotes",
    ],
    feed: str,
    out: str,
    data: str = ".",
    files_per_batch: int = 1_000,
) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    folder = TableFolder(spark, out)

    def read_feed(name: str) -> DataFrame:
        return feeds.read_feed_stream(spark, name, feed, files_per_batch)

    match job:
        case "ingest":
            listing_streams.ingest_snapshots(read_feed("snapshot_files"), folder)
        case "first-seen":
            listing_streams.first_seen_listings(read_feed("listings_raw"), folder)
        case "price-stats":
            listing_streams.city_price_stats(read_feed("listings_raw"), folder)
        case "pending-cells":
            score_streams.queue_pending_cells(
                read_feed("listings_raw"), inputs.score_cache(spark, data), folder
            )
        case "score-cache":
            score_streams.merge_answers(
                read_feed("score_responses"), inputs.score_cache(spark, data), folder
            )
        case "usage":
            score_streams.fetch_usage(read_feed("score_responses"), folder)
        case "quotes":
            model = load_model(TableFolder(spark, data), BOOSTED)
            quote_streams.answer_requests(
                read_feed("quote_requests"), inputs.listings(spark, data), model, folder
            )


COMMANDS = (
    ingest,
    export,
    clean,
    collect_scores,
    features,
    analyse,
    explorer,
    train,
    score,
    compare,
    backtest,
    quote,
    ingest_and_clean,
    raw_to_model,
    rebuild,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="nightrate", description="Rental listing analysis and pricing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_command_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    try:
        options.pop("command")(build_session(), **options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for param in list(inspect.signature(command).parameters.values())[1:]:
        annotation = param.annotation
        if annotation is bool:
            type_args = {"action": "store_true"}
        elif get_origin(annotation) is Literal:
            type_args = {"choices": get_args(annotation)}
        else:
            type_args = (
                {"nargs": "+"}
                if get_origin(annotation) is list
                else {"type": annotation}
            )
        default_args = (
            {"required": True}
            if param.default is param.empty
            else {"default": param.default}
        )
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            help=OPTION_HELP[param.name],
            **type_args,
            **default_args,
        )


def _load_saved_models(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, SavedModel]:
    return {
        name: model
        for folder in folders
        for name, model in load_models(TableFolder(spark, folder)).items()
    }
