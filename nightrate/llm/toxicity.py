"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity to labelled examples.

Toxicity often comes from a few words in a long text, so a full vocabulary would only match neighbours by topic. The
vocabulary is therefore limited to words and stems that a likelihood-ratio test associates with the label (Dunning,
1993), plus one out-of-vocabulary term. Similarity then reflects which of those terms two texts use, and how densely.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, log, when

from nightrate.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_struct_array,
    count_values,
)
from nightrate.llm.block_max import BlockMaxIndex
from nightrate.llm.corpus import (
    Shared,
    prepare_texts,
    map_chunks,
    map_texts,
    sample_by_id,
    repartition_texts,
    stored,
)
from nightrate.llm.jaccard import cluster_near_duplicates
from nightrate.llm.sparse import (
    SPARSE_VECTOR_SCHEMA,
    SparseRows,
    count_document_frequencies,
    compute_idf,
)
from nightrate.llm.words import hash_spans, split_terms

PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<example_id: long, similarity: double, toxic_share: double>>>"
# Stems are word prefixes of these byte lengths. They group rare forms of a word under one term.
STEM_LENGTHS = range(4, 9)
NO_TERM, ANY_WORD = 0, 1
# A selected term must be this many times as frequent in toxic examples and reach this likelihood-ratio statistic,
# which corresponds to a p-value of about 1e-5.
MIN_FREQUENCY_RATIO = 10
MIN_EVIDENCE = 19.5
# Each neighbour's vote is weighted by 1 / (cosine distance + DISTANCE_FLOOR) ** 2.
DISTANCE_FLOOR = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples. Identical vectors share one row, labelled with their toxic fraction."""

    terms: pd.Index
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic_shares: np.ndarray
    n_neighbours: int
    calibration: tuple[float, float] = (0.0, -np.inf)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        n_neighbours: int = 9,
        max_examples: int = 20_000,
    ) -> "ToxicityModel":
        """Fit on a deterministic sample of at most `max_examples` rows of `labels` (doc_id, toxic as 0 or 1).

        Document frequencies are computed over all `documents`. Null labels and labels without a document are ignored.
        Exact duplicates count once, as toxic if at least half of their labels are. Near-duplicates count once during
        term selection, and every term that passes the test is kept. With no examples, every score is 0.
        """
        texts = prepare_texts(documents)
        labels = labels.select(
            col("doc_id").cast("long"), col("toxic").cast("int")
        ).dropna()
        labelled = texts.join(broadcast(sample_by_id(labels, max_examples)), "doc_id")
        is_toxic = (avg("toxic") >= 0.5).cast("long").alias("toxic")
        examples = repartition_texts(
            stored(
                labelled.groupBy("text").agg(F.min("doc_id").alias("doc_id"), is_toxic)
            )
        )

        terms = _select_discriminative_terms(_with_near_duplicate_weights(examples))
        idf = compute_idf(
            *count_document_frequencies(
                texts, partial(_count_terms, terms), len(terms) + 1
            )
        )
        rows = _build_distinct_vectors(examples, terms, idf)
        vectors = SparseRows.from_table(rows)
        n_toxic = rows["n_toxic"].to_numpy()
        n_all = rows["n_all"].to_numpy()
        index = BlockMaxIndex.build(vectors, len(idf))
        model = cls(
            terms, idf, index, rows["doc_id"].to_numpy(), n_toxic / n_all, n_neighbours
        )
        return (
            replace(model, calibration=model._calibrate(vectors, n_toxic, n_all))
            if len(rows)
            else model
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the L2-normalised TF-IDF vectors of `texts`."""
        return _compute_tfidf_vectors(self.terms, self.idf, texts)

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column of the toxicity probability (`score`) and the nearest examples (`evidence`).

        The result depends only on the text, so duplicates score the same. A null or empty text has no neighbours and
        gets the lowest score. Ties between neighbours are broken by index order.
        """
        shared_model = Shared(self)
        return map_texts(
            lambda texts: shared_model.get()._judge(texts), PREDICTION_SCHEMA, text
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and the `verdict` fields for every row, regardless of its id. Empty input yields no rows."""
        predictions = repartition_texts(documents.select("doc_id", "text")).withColumn(
            "verdict", self.verdict("text")
        )
        return predictions.select("doc_id", "verdict.*")

    def _judge(self, texts: pa.Array) -> pa.Array:
        rows, similarities = self.index.search(self.vectors(texts), self.n_neighbours)
        found = rows >= 0
        shares = np.append(self.toxic_shares, 0)[rows]
        slope, intercept = self.calibration
        neighbours = to_struct_array(
            example_id=self.example_ids[rows[found]],
            similarity=similarities[found],
            toxic_share=shares[found],
        )
        evidence = Ragged(neighbours, lengths_to_offsets(found.sum(axis=1))).to_lists()
        return to_struct_array(
            score=_sigmoid(slope * _knn_vote(similarities, shares) + intercept),
            evidence=evidence,
        )

    def _calibrate(
        self, vectors: SparseRows, n_toxic: np.ndarray, n_all: np.ndarray
    ) -> tuple[float, float]:
        """Fit Platt scaling to the examples' leave-one-out votes (Platt, 1999)."""
        rows, similarities = self.index.search(vectors, self.n_neighbours + 1)
        is_self = rows == np.arange(len(rows))[:, None]
        is_eligible = ~is_self | (n_all > 1)[:, None]
        similarities = similarities * (
            is_eligible & (is_eligible.cumsum(axis=1) <= self.n_neighbours)
        )
        votes = []
        for label in (0, 1):
            loo_share = (n_toxic - label) / np.maximum(n_all - 1, 1)
            votes.append(
                _knn_vote(
                    similarities,
                    np.where(is_self, loo_share[:, None], self.toxic_shares[rows]),
                )
            )
        n_clean = n_all - n_toxic
        targets = np.repeat(
            [1 / (n_clean.sum() + 2), 1 - 1 / (n_toxic.sum() + 2)], len(rows)
        )
        return _fit_logistic(
            np.concatenate(votes), targets, np.concatenate([n_clean, n_toxic])
        )


def _hash_words_and_stems(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's word indices and a lookup table of word and stem hashes with one row per distinct word."""
    words = split_terms(pc.utf8_lower(texts))
    codes, hashes = pd.factorize(words.hashes().values)
    occurrence = np.empty(len(hashes), np.int64)
    occurrence[codes] = np.arange(len(codes))
    starts = words.starts[occurrence]
    lengths = words.ends[occurrence] - words.starts[occurrence]
    stems = [
        np.where(
            lengths >= size,
            ~hash_spans(words.data, starts, np.minimum(lengths, size)),
            NO_TERM,
        )
        for size in STEM_LENGTHS
    ]
    return Ragged(codes, words.offsets), np.column_stack([hashes, *stems]).view(
        np.int64
    )


def _count_terms(terms: pd.Index, texts: pa.Array) -> SparseRows:
    """Count term occurrences per text. An extra final column counts out-of-vocabulary words."""
    words, hashes = _hash_words_and_stems(texts)
    columns = terms.get_indexer(hashes.ravel()).reshape(hashes.shape)
    width = len(terms) + 1
    rows = words.rows()
    in_vocab = (columns >= 0).any(axis=1)[words.values]
    columns = columns[words.values[in_vocab]]
    vocab_cells = (rows[in_vocab, None] * width + columns)[columns >= 0]
    cells, counts = count_values(
        np.concatenate([vocab_cells, rows[~in_vocab] * width + len(terms)])
    )
    return SparseRows(
        cells % width, counts, np.searchsorted(cells, np.arange(len(words) + 1) * width)
    )


def _compute_tfidf_vectors(
    terms: pd.Index, idf: np.ndarray, texts: pa.Array
) -> SparseRows:
    """Compute unit TF-IDF vectors. TF is the square root of the count, so repeating a text keeps its direction."""
    counts = _count_terms(terms, texts)
    return counts.unit_length(np.sqrt(counts.weights) * idf[counts.columns])


def _with_near_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to 1 per near-duplicate cluster and label.

    Without it, many near-duplicates of one toxic text would associate all its ordinary words with the label.
    """
    clusters = cluster_near_duplicates(examples).select("doc_id", "component_id")
    clusters = stored(
        clusters.join(broadcast(examples.select("doc_id", "toxic")), "doc_id")
    )
    cluster_weights = clusters.groupBy("component_id", "toxic").agg(
        (1 / F.count("*")).alias("weight")
    )
    weights = clusters.join(
        broadcast(cluster_weights), ["component_id", "toxic"]
    ).select("doc_id", "weight")
    return examples.join(broadcast(weights), "doc_id")


def _select_discriminative_terms(examples: DataFrame) -> pd.Index:
    """Select terms strongly overrepresented in toxic examples, ordered by descending likelihood-ratio statistic.

    Each distinct word counts once per example, scaled by the example's `weight`. A stem's count therefore grows with
    its number of word forms, but repeating a word has no effect.
    """

    def count_terms_by_label(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes = _hash_words_and_stems(chunk["text"])
        hashes = np.column_stack([hashes, np.full(len(hashes), ANY_WORD)])
        codes, terms = pd.factorize(hashes.ravel())
        forms, rows = np.divmod(
            count_values(words.values * len(words) + words.rows())[0], len(words)
        )
        cells = codes.reshape(hashes.shape)[forms] * len(words) + rows[:, None]
        cells, n_forms = count_values(cells[(hashes != NO_TERM)[forms]])
        columns, text_indices = np.divmod(cells, len(words))
        is_toxic = chunk["toxic"].to_numpy()[text_indices]
        weights = chunk["weight"].to_numpy()[text_indices]
        raw_counts = {
            "toxic": n_forms * is_toxic,
            "clean": n_forms * (1 - is_toxic),
            "toxic_texts": is_toxic,
        }
        sums = {
            name: np.bincount(columns, weights * n, len(terms)).astype(float)
            for name, n in raw_counts.items()
        }
        return pa.record_batch({"term": terms, **sums})

    def log_likelihood(hits: Column, trials: float) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    counts = map_chunks(
        examples,
        count_terms_by_label,
        "term long, toxic double, clean double, toxic_texts double",
    )
    # Round the sums, or floating-point error could push a single cluster's total weight just above 1.
    counts = stored(
        counts.groupBy("term").agg(
            *(F.round(F.sum(name), 9).alias(name) for name in counts.columns[1:])
        )
    )
    toxic, clean = col("toxic"), col("clean")
    n_toxic, n_clean = counts.where(col("term") == ANY_WORD).select(
        toxic, clean
    ).first() or (0.0, 0.0)
    alt_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    statistic = 2 * (
        alt_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    selected = counts.where("toxic_texts > 1").where(
        toxic * n_clean > MIN_FREQUENCY_RATIO * clean * n_toxic
    )
    selected = (
        selected.where(statistic >= MIN_EVIDENCE)
        .select("term", statistic.alias("evidence"))
        .toArrow()
    )
    return pd.Index(
        selected.sort_by([("evidence", "descending"), ("term", "ascending")])[
            "term"
        ].to_numpy()
    )


def _build_distinct_vectors(
    examples: DataFrame, terms: pd.Index, idf: np.ndarray
) -> pa.Table:
    """Return deduplicated vectors with their label counts, sorted by term so similar examples share index blocks."""

    def vectorize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _compute_tfidf_vectors(terms, idf, chunk["text"])
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "toxic": chunk["toxic"], **vectors.to_columns()}
        )

    vectors = map_chunks(
        examples, vectorize, f"doc_id long, toxic long, {SPARSE_VECTOR_SCHEMA}"
    ).groupBy("columns", "weights")
    rows = vectors.agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("toxic").alias("n_toxic"),
        F.count("*").alias("n_all"),
    )
    return rows.toArrow().sort_by([("columns", "ascending"), ("weights", "ascending")])


def _knn_vote(similarities: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    """Return the distance-weighted mean label of each row's neighbours, or 0 if it has none."""
    weights = (similarities > 0) / (1 - similarities + DISTANCE_FLOOR) ** 2
    return (weights * toxic_shares).sum(axis=1) / np.maximum(
        weights.sum(axis=1), np.finfo(float).tiny
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept with Newton's method. The slope is kept non-negative to avoid inverting the votes."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    parameters = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ parameters)
        hessian = design.T @ (
            design * (weights * fitted * (1 - fitted))[:, None]
        ) + 1e-3 * np.eye(2)
        parameters += (
            np.linalg.pinv(hessian, hermitian=True)
            @ design.T
            @ (weights * (targets - fitted))
        )
    if parameters[0] < 0:
        return _fit_logistic(np.zeros_like(inputs), targets, weights)
    return float(parameters[0]), float(parameters[1])
