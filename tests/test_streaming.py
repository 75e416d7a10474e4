"""Tests that streaming job output is independent of batching, arrival order and restarts."""

import re
from collections.abc import Callable
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightrate.models.store import BOOSTED, load_model
from nightrate.queries import ingest, streams, streams_sql
from nightrate.streaming import feeds, listings, quotes, scores
from nightrate.streaming.sinks import BatchLog, UpsertTable, DeduplicatedLog
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)


class Job(NamedTuple):
    """A streaming job with its feed, the feed's natural ordering column, reference SQL and static inputs."""

    function: Callable
    feed: str
    order: str
    sql: str
    inputs: Callable = lambda tables: ()

    def run(self, stream_df, tables, out):
        return self.function(stream_df, *self.inputs(tables), out)


def the_cache(tables):
    return [tables.read("score_cache")]


def the_model(tables):
    return [tables.read("listings"), load_model(tables, BOOSTED)]


QUOTE_JOB = Job(
    quotes.answer_requests,
    "quote_requests",
    "requested_at",
    streams_sql.STREAM_PRICE_QUOTES,
    the_model,
)
JOBS = [
    Job(
        listings.first_seen_listings,
        "listings_raw",
        "ingest_seq",
        streams_sql.STREAM_FIRST_SEEN_LISTINGS,
    ),
    Job(
        listings.city_price_stats,
        "listings_raw",
        "ingest_seq",
        streams_sql.STREAM_CITY_PRICE_STATS,
    ),
    Job(
        scores.queue_pending_cells,
        "listings_raw",
        "ingest_seq",
        streams_sql.STREAM_PENDING_CELLS,
        the_cache,
    ),
    Job(
        scores.merge_answers,
        "score_responses",
        "fetched_at",
        streams_sql.STREAM_SCORE_CACHE,
        the_cache,
    ),
    Job(
        scores.fetch_usage,
        "score_responses",
        "fetched_at",
        streams_sql.STREAM_FETCH_USAGE,
    ),
    QUOTE_JOB,
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes Arrow tables to a feed directory and streams them one file per micro-batch."""
    feed_dir, file_ids = tmp_path / "feed", count()
    feed_dir.mkdir()

    def append_to_feed(feed, *batches):
        for batch in batches:
            pq.write_table(batch, feed_dir / f"{next(file_ids)}.parquet")
        return feeds.read_feed_stream(spark, feed, str(feed_dir), files_per_batch=1)

    return append_to_feed


def delete_last_commit(out):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(out.root).glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.function.__name__)
def test_output_is_unaffected_by_reverse_order_redelivery_and_restart(
    tiny, out, deliver, job
):
    events = pq.read_table(tiny.path(job.feed)).sort_by([(job.order, "descending")])
    batch_size = len(events) // 3
    n_redelivered = batch_size // 2 if job.feed != "listings_raw" else 0
    job.run(
        deliver(job.feed, events[:batch_size], events[batch_size : 2 * batch_size]),
        tiny,
        out,
    )
    delete_last_commit(out)
    result_df = job.run(
        deliver(job.feed, events[2 * batch_size - n_redelivered :]), tiny, out
    )
    assert_same_rows(result_df, run_duckdb_sql(tiny.root, job.sql))


def test_invalid_requests_are_quarantined_once(spark, tiny, out, deliver):
    request = (
        tiny.read("quote_requests")
        .limit(1)
        .withColumns({"city": lit("NYC"), "bedrooms": lit(7.0)})
        .toArrow()
    )
    assert (
        QUOTE_JOB.run(deliver("quote_requests", request, request), tiny, out).count()
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(out.subfolder("rejected_requests").root), "bad_fields"
    ) == [(["city", "bedrooms"],)]


def test_streaming_ingest_matches_batch_ingest(spark, small):
    assert_same_rows(
        streams.stream_ingest_snapshots(spark, small.root),
        ingest.ingest_snapshots(spark, small.root),
    )


def test_higher_priority_file_replaces_records_even_when_empty(table, out, deliver):
    def ingest_file(path, content):
        snapshot = table(
            feeds.FEED_SCHEMAS["snapshot_files"], [(path, None, content)]
        ).toArrow()
        return collect_sorted_rows(
            listings.ingest_snapshots(deliver("snapshot_files", snapshot), out),
            "city",
            "id",
        )

    assert ingest_file("d/la_listings.csv", b"id\n1\n2\n") == [("la", 1), ("la", 2)]
    assert ingest_file("d/nyc_raw.csv", b"id\n3\n") == [
        ("la", 1),
        ("la", 2),
        ("nyc", 3),
    ]
    delete_last_commit(out)
    assert ingest_file("d/nyc_listings.csv", b"id\n4\n") == [
        ("la", 1),
        ("la", 2),
        ("nyc", 3),
    ]
    assert ingest_file("d/la_raw.csv", b"id\n") == [("nyc", 3)]


def test_small_batches_do_not_rewrite_a_large_table(spark, table, out):
    schema = "id bigint, n bigint"
    sink = UpsertTable(
        out, schema, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    sink.upsert(spark.range(50_000).withColumn("n", col("id")), 0)
    for batch_id in (1, 2, 2, 3):
        sink.upsert(table(schema, [(5, 100)]), batch_id)
    assert collect_sorted_rows(sink.read().filter("id in (5, 6)")) == [(5, 305), (6, 6)]
    assert "0_0" in BatchLog(out, schema).names()


def test_compaction_bounds_file_count_and_write_amplification(
    spark, table, out, monkeypatch
):
    original_append, segments = BatchLog.append, []
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda log, df, name: segments.append(name) or original_append(log, df, name),
    )
    sink = UpsertTable(out, "id bigint", lambda df: df.coalesce(1))
    for batch_id in range(100):
        sink.upsert(spark.range(1000 * batch_id, 1000 * (batch_id + 1)), batch_id)
        assert (
            len(list(Path(out.root).glob("*/*.parquet")))
            == len(sink.unmerged().inputFiles())
            <= 12
        )
    assert (
        sum(
            int(last) - int(first) + 1
            for first, last in (name.split("_") for name in segments)
        )
        <= 500
    )
    assert sink.read().distinct().count() == sink.read().count() == 100_000


def test_segments_from_previous_runs_are_retained_but_not_read_twice(spark, out):
    for batch_id in range(6):
        sink = UpsertTable(out, "id bigint", lambda df: df.coalesce(1))
        sink.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        len(sink.unmerged().inputFiles()) < len(BatchLog(out, "id bigint").names()) == 6
    )
    assert collect_sorted_rows(sink.read()) == [(i,) for i in range(6)]


def test_deduplication_pushes_down_bucket_filter(table, out, monkeypatch):
    schema = "id bigint, hour int"
    original_append = BatchLog.append
    plans = []
    log = DeduplicatedLog(out, schema, ["id"], col("hour"))
    log.append(table(schema, [(hour, hour) for hour in range(50)]), 0)
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda *args: plans.append(get_physical_plan(args[1]))
        or original_append(*args),
    )
    assert collect_sorted_rows(log.append(table(schema, [(0, 0), (77, 49)]), 1)) == [
        (77, 49)
    ]
    assert re.search(r"PushedFilters: \[In\(bucket, \[\d+,\d+\]\)", plans[0])
    assert log.append(table(schema, []), 2).isEmpty()


def test_partially_written_batch_is_ignored_and_overwritten_on_retry(table, out):
    log = BatchLog(out, "id bigint")
    log.append(table("id bigint", [(1,)]), 0)
    Path(out.root, "batch=0", "_SUCCESS").unlink()
    assert log.read().count() == 0
    assert collect_sorted_rows(log.append(table("id bigint", [(1,), (2,)]), 0)) == [
        (1,),
        (2,),
    ]
