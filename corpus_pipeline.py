"""Five-stage pipeline that turns raw documents into packed training sequences using `nightrate.llm` operators.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages except the last preserve
the input columns. Null or empty text is treated as clean and passes every stage. The second stage drops rows with a
null id and deduplicates by id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from nightrate.llm.corpus import deduplicate_by_id, repartition_texts, exclude_ids
from nightrate.llm.decontamination import find_leaks
from nightrate.llm.jaccard import cluster_near_duplicates
from nightrate.llm.packing import tokenize_into_pieces, pack_pieces
from nightrate.llm.pii import PiiTagger, label_by_patterns
from nightrate.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
)
from nightrate.llm.tokens import resolve_tokenizer_path
from nightrate.llm.toxicity import ToxicityModel
from nightrate.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    inputs = TableFolder(spark, sf_dir)
    model = ToxicityModel.fit(inputs.read("documents"), inputs.read("labels"))
    return repartition_texts(docs).filter(
        model.verdict("text")["score"] < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    docs = deduplicate_by_id(docs)
    clusters = cluster_near_duplicates(docs, width=5, threshold=0.8)
    return exclude_ids(docs, clusters.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return exclude_ids(
        docs, find_leaks(docs, TableFolder(spark, sf_dir).read("benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the documents that changed."""
    redacted = PiiTagger.fit(label_by_patterns(docs)).redacted("text")
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    return repartition_texts(docs).withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to `out_dir` or a new shared folder, and return the final output."""
    output_folder = (
        TableFolder(spark, out_dir) if out_dir else TableFolder.fresh(spark, "corpus")
    )
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs
