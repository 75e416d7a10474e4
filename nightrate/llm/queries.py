"""Predefined (spark, data_dir) queries that run each operator on the full `documents` table with production settings.

Texts, spans and ids are reported as digests so that runs can be compared row by row. Document ids are assumed unique.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from nightrate.llm.decontamination import flag_contaminated
from nightrate.llm.jaccard import cluster_near_duplicates
from nightrate.llm.language import LanguageModel
from nightrate.llm.packing import tokenize_into_pieces, pack_pieces
from nightrate.llm.pii import PiiTagger, label_by_patterns
from nightrate.llm.pii_patterns import RULES
from nightrate.llm.ppm import PpmModel
from nightrate.llm.substrings import remove_duplicate_substrings
from nightrate.llm.token_files import read_token_files, write_token_files
from nightrate.llm.tokens import resolve_tokenizer_path
from nightrate.llm.toxicity import ToxicityModel
from nightrate.llm.unigrams import UnigramModel
from nightrate.queries.inputs import load_table
from nightrate.sources.storage import new_scratch_path

TOXICITY_THRESHOLD = 0.5
SEQUENCE_LENGTH = 2048
# Vocabulary file and end-of-document token id, for sequence packing and for token files.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting examples. One fifth of the labels are held out."""
    documents = load_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(fold=0, n_folds=5)
    scores_df = ToxicityModel.fit(
        documents, load_table(spark, data_dir, "labels").filter(~is_holdout)
    ).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "evidence"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's regex-matched PII spans, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = load_table(spark, data_dir, "documents")
    findings_df = PiiTagger.fit(label_by_patterns(documents)).find(documents)
    findings_df = findings_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    )
    counts = {
        kind: size("base") - size(array_remove("base.kind", kind)) for kind in RULES
    }
    return findings_df.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. One quarter of the documents are held out."""
    documents = load_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(fold=2, n_folds=4)
    predictions_df = LanguageModel.fit(documents.filter(~is_holdout)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    documents = load_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a digest of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        load_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and word unigram log10 probabilities. One seventh of the documents are held out."""
    documents = load_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(fold=2, n_folds=7)
    unigram_model = UnigramModel.fit(documents.filter(~is_holdout))
    unigram_scores_df = unigram_model.score(documents).withColumnRenamed(
        "log10_probability", "base_score"
    )
    ppm_scores_df = (
        PpmModel.fit(documents.filter(~is_holdout))
        .score(documents)
        .withColumnRenamed("log10_probability", "score")
    )
    return unigram_scores_df.join(ppm_scores_df, "doc_id").select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.85, four-word shingles)."""
    return cluster_near_duplicates(
        load_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and CRC-32."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(FILE_VOCABULARY),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_holdout(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
