"""Streaming job that generates price quotes for incoming requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightrate.listings.requests import Scenarios, validate
from nightrate.models.quotes import quote
from nightrate.models.store import BOOSTED, SavedModel
from nightrate.session import run_concurrently
from nightrate.sources.tables import TableFolder
from nightrate.streaming.feeds import run_until_caught_up, event_hour
from nightrate.streaming.sinks import BatchLog, DeduplicatedLog

QUOTE_SCHEMA = "request_id bigint, city string, neighbourhood string, price_boosted double, range_low double, range_high double"


def answer_requests(
    requests: DataFrame, listings: DataFrame, boosted: SavedModel, out: TableFolder
) -> DataFrame:
    """Append one quote per valid request to `quotes`, and route invalid requests to `rejected_requests`."""
    scenarios = Scenarios(listings)
    schema = validate(requests, ["requested_at"]).schema
    request_log = DeduplicatedLog(
        out.subfolder("received_requests"),
        schema,
        ["request_id"],
        event_hour("requested_at"),
    )
    rejected_log = BatchLog(out.subfolder("rejected_requests"), schema)
    quote_log = BatchLog(out.subfolder("quotes"), QUOTE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = request_log.append(
            validate(batch_df, ["requested_at"]), batch_id
        )
        run_concurrently(
            out.spark,
            lambda: quote_log.append(
                quote(scenarios.features(new_requests_df), {BOOSTED: boosted}), batch_id
            ),
            lambda: rejected_log.append(
                new_requests_df.filter(~col("is_valid")), batch_id
            ),
        )

    run_until_caught_up(requests, out, "answer_requests", process_batch)
    return quote_log.read()
