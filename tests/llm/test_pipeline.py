"""End-to-end tests for the corpus pipeline with known cases. Insults, benchmark items and addresses are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, deduplicate_by_id, random_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = random_text(7000, 30)


@pytest.fixture
def inputs(out, corpus, table):
    """Return a function that writes the three input tables and returns their folder."""

    def write_inputs(rows, labels, benchmark_items):
        folder = out.subfolder("inputs")
        metadata_exprs = (
            "string(null) AS lang",
            "'web' AS source",
            "bigint(length(text)) AS n_chars",
        )
        folder.write("documents", corpus(rows).selectExpr("*", *metadata_exprs))
        folder.write("labels", table("doc_id long, toxic int", labels))
        folder.write("benchmark", table("item_id long, text string", benchmark_items))
        return folder

    return write_inputs


def test_each_stage_removes_only_expected_documents(spark, inputs, out):
    toxic = {
        seed: f"{random_text(seed, 80)} blorp grumbler blorp" for seed in range(30)
    }
    clean = {seed: random_text(seed, 80) for seed in range(30, 150)}
    # This near-duplicate has a lower id than its original, but the toxicity filter drops it before deduplication.
    toxic[-1] = f"{clean[33]} blorp grumbler blorp"
    duplicates = {
        200: clean[30],
        201: f"{clean[31]} and more",
        202: clean[32].title().replace("É", "é"),
    }
    contaminated = {300: f"{random_text(300, 80)} {BENCHMARK_ITEM}"}
    with_pii = {400: f"{random_text(400, 80)} ida@example.org"}
    rows = [
        *(toxic | clean | duplicates | contaminated | with_pii).items(),
        *EDGE_CASE_ROWS,
    ]
    folder = inputs(
        rows,
        [(seed, int(seed < 30)) for seed in range(5, 140)],
        [(1, BENCHMARK_ITEM), (2, None)],
    )
    packed_df = corpus_pipeline.run(spark, folder.root, out.root)

    remaining_ids = set(deduplicate_by_id(rows))
    for stage, removed in {
        "toxicity": toxic,
        "near_duplicates": duplicates,
        "decontamination": contaminated,
        "pii": {},
    }.items():
        remaining_ids -= set(removed)
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(out.read(stage), "doc_id")
        } - {None} == remaining_ids
        assert out.read(stage).dtypes == folder.read("documents").dtypes
    texts = deduplicate_by_id(rows) | {-5: None, 400: f"{random_text(400, 80)} <EMAIL>"}
    expected = [
        (key, texts[key], None if texts[key] is None else len(texts[key]))
        for key in sorted(remaining_ids)
    ]
    assert collect_sorted_rows(out.read("pii"), "doc_id", "text", "n_chars") == expected
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(remaining_ids)
    ]


def test_empty_input_returns_no_rows(spark, inputs):
    assert corpus_pipeline.run(spark, inputs([], [], []).root).collect() == []
