"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., 2013). Each epoch
is one Spark job: every shard trains from the same initial state, and the resulting states are averaged
(McDonald, Hall and Mann, 2010). Probabilities are calibrated by temperature scaling on a held-out shard.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from nightrate.functions.arrays import to_lists, to_matrix
from nightrate.llm.arrays import (
    lengths_to_offsets,
    to_struct_array,
    count_values,
    to_contiguous_array,
)
from nightrate.llm.corpus import (
    Shared,
    get_chunk_slices,
    map_chunks,
    map_texts,
    deduplicate_by_id,
    sanitize_text,
    sample_by_id,
    repartition_texts,
    stored,
)
from nightrate.llm.sparse import SparseRows, count_document_frequencies, compute_idf
from nightrate.operators.sizing import group_round_robin

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_SIZE = 3
HASH_BITS = 18
# 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of training shards. One additional shard is held out for temperature scaling.
TRAINING_SHARDS = 8
BATCH_ROWS = 8
TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state holds per-weight sums of adjusted gradients and of squared gradients."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty sets most to zero."""
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Return the state after one training pass. Each mini-batch updates only the weights of its own n-grams."""
        state = state.copy()
        for rows in np.array_split(
            np.arange(len(labels)), len(labels) // BATCH_ROWS + 1
        ):
            batch = vectors.take(rows)
            active_features, columns = np.unique(batch.columns, return_inverse=True)
            inputs = np.zeros((len(rows), len(active_features)))
            inputs[batch.rows(), columns] = batch.weights
            grad_sums, squared_sums = active_state = state[:, active_features]
            weights = self.weights(active_state)
            errors = np.exp(_log_softmax(inputs @ weights))
            errors[np.arange(len(rows)), labels[rows]] -= 1
            gradient = inputs.T @ errors
            sigma = (
                np.sqrt(squared_sums + gradient**2) - np.sqrt(squared_sums)
            ) / self.rate
            state[:, active_features] = (
                grad_sums + gradient - sigma * weights,
                squared_sums + gradient**2,
            )
        return state


@dataclass(frozen=True)
class GramFeatures:
    """Hashed n-gram vocabulary: the feature index of each hash (-1 if unused) and the IDF of each feature."""

    columns: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, max_features: int) -> "GramFeatures":
        """Select up to `max_features` n-grams with the highest document frequency in `texts`."""
        frequencies, n_texts = count_document_frequencies(
            texts, _count_ngrams, 1 << HASH_BITS
        )
        top_hashes = np.argsort(-frequencies, kind="stable")[
            : min(max_features, np.count_nonzero(frequencies))
        ]
        columns = np.full(len(frequencies), -1, np.int32)
        columns[top_hashes] = np.arange(len(top_hashes))
        return cls(columns, compute_idf(frequencies[top_hashes], n_texts))

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return unit-length TF-IDF vectors with sublinear (log-scaled) term frequencies."""
        counts = _count_ngrams(texts)
        columns = self.columns[counts.columns]
        in_vocab = np.flatnonzero(columns >= 0)
        term_counts = SparseRows(
            columns[in_vocab],
            counts.weights[in_vocab],
            np.searchsorted(in_vocab, counts.offsets),
        )
        return term_counts.unit_length(
            (1 + np.log(term_counts.weights)) * self.idf[term_counts.columns]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier with one weight column per entry in `languages`."""

    languages: list[str]
    features: GramFeatures
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 20_000,
        max_features: int = 50_000,
        optimizer: Ftrl = Ftrl(),
    ) -> "LanguageModel":
        """Train on the `documents` with a non-null `doc_id`, `text` and `lang`, deduplicated by id.

        Document frequencies use all labelled documents; weights use a deterministic sample of at most `max_examples`.
        With no labelled documents, the model predicts `und` for every text.
        """
        labelled = repartition_texts(
            deduplicate_by_id(documents.select("doc_id", "text", "lang").dropna())
        )
        labelled = labelled.withColumn("text", sanitize_text("text"))
        features = GramFeatures.fit(labelled, max_features)
        examples = _sample_examples(labelled, max_examples)
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        state = np.zeros((2, len(features.idf), len(languages)))
        model = cls(languages, features, optimizer.weights(state))
        for _ in range(optimizer.epochs):
            state = _train_epoch(
                examples.filter(col("shard") < TRAINING_SHARDS), model, optimizer, state
            )
        model = replace(model, weights=optimizer.weights(state))
        return replace(
            model,
            temperature=_fit_temperature(
                examples.filter(col("shard") == TRAINING_SHARDS), model
            ),
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the temperature-scaled logits for each text and language."""
        return self.features.vectors(texts).dot(self.weights) / self.temperature

    def prediction(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language (`lang_pred`) and its probability (`score`).

        Null texts and texts without letters get `und` with score 0. Ties are broken alphabetically by language.
        """
        shared_model = Shared(self)
        return map_texts(
            lambda texts: shared_model.get()._predict(texts),
            "struct<lang_pred: string, score: double>",
            text,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and the `prediction` fields for every input row, including null or duplicate ids."""
        predicted = repartition_texts(documents.select("doc_id", "text")).withColumn(
            "prediction", self.prediction("text")
        )
        return predicted.select("doc_id", "prediction.*")

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = np.pad(
            np.exp(_log_softmax(self.logits(texts))) * has_letter[:, None],
            [(0, 0), (1, 0)],
        )
        labels = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        return to_struct_array(lang_pred=labels, score=probabilities.max(axis=1))


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each text after lowercasing it and padding it with spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded)))
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(padded) << HASH_BITS)
    )
    row_starts = np.arange(len(padded) + 1, dtype=key_dtype) << HASH_BITS
    key_prefixes = np.repeat(row_starts[:-1], np.diff(offsets))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for length in range(1, MAX_NGRAM_SIZE + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * HASH_MULTIPLIER
        keys.append(key_prefixes[: len(hashes)] | hashes >> 32 - HASH_BITS)
        # Longer n-grams starting here would cross into the next text, so count them in an extra row, which is dropped.
        key_prefixes[np.maximum(offsets[1:] - length, 0)] = row_starts[-1]
    keys, counts = count_values(np.concatenate(keys))
    offsets = np.searchsorted(keys, row_starts)
    return SparseRows(
        (keys[: offsets[-1]] % (1 << HASH_BITS)).astype(np.intp),
        counts[: offsets[-1]],
        offsets,
    )


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample documents as (text, lang, turn, shard). Raw texts are stored as they are much smaller than vectors."""
    sample = labelled.join(
        broadcast(sample_by_id(labelled.select("doc_id"), max_examples)), "doc_id"
    )
    sort_key = xxhash64("text").alias("turn")
    shard = pmod(sort_key, lit(TRAINING_SHARDS + 1)).cast("int").alias("shard")
    return stored(sample.select("text", "lang", sort_key, shard))


def _encode_labels(
    examples: pa.Table | pa.RecordBatch, languages: list[str]
) -> np.ndarray:
    return pc.index_in(examples["lang"], pa.array(languages)).to_numpy()


def _train_epoch(
    examples: DataFrame, model: LanguageModel, optimizer: Ftrl, state: np.ndarray
) -> np.ndarray:
    shared = Shared((model, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, (base_model, shard_state) = (
            shard.sort_by([("turn", "ascending"), ("lang", "ascending")]),
            shared.get(),
        )
        texts = to_contiguous_array(shard["text"])
        labels = _encode_labels(shard, base_model.languages)
        for rows in get_chunk_slices(texts):
            shard_state = optimizer.learn(
                shard_state, base_model.features.vectors(texts[rows]), labels[rows]
            )
        return pa.table({"shard": shard["shard"][:1], "state": [shard_state.tobytes()]})

    shards = group_round_robin(examples, "shard", TRAINING_SHARDS).applyInArrow(
        train_shard, "shard int, state binary"
    )
    states = [
        np.frombuffer(row.state).reshape(state.shape)
        for row in sorted(shards.collect())
    ]
    return np.mean(states or [state], axis=0)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises log loss. Label smoothing stops perfect accuracy from driving it to zero."""
    shared_model = Shared(model)
    n_languages = len(model.languages)

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        logits = shared_model.get().logits(chunk["text"])
        return pa.record_batch(
            {
                "label": _encode_labels(chunk, shared_model.get().languages),
                "logits": to_lists(logits),
            }
        )

    scored = map_chunks(
        examples, score_chunk, "label int, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = to_matrix(scored["logits"])
    smoothing = 1 / (len(scored) + 2)
    targets = (
        np.eye(n_languages)[scored["label"].to_numpy()] * (1 - smoothing)
        + smoothing / n_languages
    )
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
