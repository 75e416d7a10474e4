"""Tests for snapshot ingestion, CSV export and storage. All file contents are synthetic."""

import csv
import gzip
import io
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from nightrate.columns import CITIES
from nightrate.listings import deliveries
from nightrate.queries.ingest import (
    delivery_changes,
    ingest_snapshots,
    snapshot_schema_audit,
)
from nightrate.sources import storage
from nightrate.sources.tables import export_csv, read_table
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "ends in \\",
    '\\"',
    "  padded\t",
    "NaN",
    "null",
    "#1",
    "🏠",
    '"',
    " ",
    '""',
    "\n",
]


def to_csv_bytes(rows, line_terminator="\n", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def cast_value(text, data_type):
    try:
        if data_type == "bigint":
            return int(text.removesuffix(".0"))
        return float(text) if data_type == "double" else text or None
    except ValueError:
        return None


def parse_csv(path, content):
    content = gzip.decompress(content) if path.endswith(".gz") else content
    return csv.DictReader(io.StringIO(content.decode(), newline=""))


@pytest.fixture
def landing(tmp_path):
    """Return a helper that writes files to a landing directory and returns its path, which needs URI escaping."""
    landing_dir = tmp_path / "landing 100%"

    def write_files(files):
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(landing_dir)

    return write_files


def test_duplicates_are_compared_with_first_record_per_listing(table, both_plans):
    records = [
        (1, "a", "nyc", 7, "$1,000.00"),
        (2, "a", "nyc", 7, "$90.00"),
        (3, "a", "nyc", 8, None),
        (4, "a", "nyc", None, "$5.00"),
        (5, "b", "nyc", 7, "$1000"),
        (6, "b", "nyc", 8, "n/a"),
        (7, "b", "nyc", 8, "$5.00"),
        (8, "b", "nyc", None, "$5.00"),
        (9, "b", "la", 7, "$90.00"),
    ]
    ingested_df = table(
        "ingest_seq long, delivery string, city string, id long, price string",
        reversed(records),
    )
    expected = [
        ("a", "nyc", 4, 2, 0, 1, 1),
        ("b", "la", 1, 1, 0, 0, 0),
        ("b", "nyc", 4, 0, 2, 1, 1),
    ]
    assert (
        collect_sorted_rows(deliveries.summarize_delivery_changes(ingested_df))
        == expected
    )
    assert (
        collect_sorted_rows(deliveries.summarize_delivery_changes(ingested_df.limit(0)))
        == []
    )


def test_export_writes_lossless_standard_csv_and_overwrites_previous_output(table, out):
    schema = "id bigint, city string, name string, latitude double"
    export_csv(table(schema, [(0, "gone", "old", 0.0)]), "city", out, "csv")
    rows = [
        (2**53 + i, CITIES[i % 2], text, 0.1 + i / 3)
        for i, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    assert collect_sorted_rows(
        export_csv(table(schema, [*rows, (-1, "la", "", None)]), "city", out, "csv")
    ) == [
        (-1, "la", None, None),
        *rows,
    ]
    names = [
        record["name"]
        for path in Path(out.root).glob("csv/*/*.csv")
        for record in parse_csv(path.name, path.read_bytes())
    ]
    assert sorted(names) == sorted([*EDGE_CASE_TEXTS, "", ""])


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert storage.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    ).startswith("hdfs://shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_cluster_session({}))
