"""Count keys, such as words or byte n-grams, across a corpus and sum their scores per document."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from nightrate.llm.arrays import Ragged, count_values
from nightrate.llm.corpus import Shared, map_chunks, filter_most_frequent, stored
from nightrate.operators.joins import salted_join

# Extracts the 64-bit keys of each text in a batch. Must return at least one key per text.
KeyExtractor = Callable[[pa.Array], Ragged]
COUNTING_CHUNK_BYTES = 4 << 20
MAX_BROADCAST_KEYS = 1 << 19


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return (key, count) across all texts. Counts are pre-aggregated map-side so hot keys don't skew the shuffle."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            list(count_values(extract_keys(chunk["text"]).values)), ["key", "count"]
        )

    partial_counts = map_chunks(
        texts, count_chunk, "key long, count long", COUNTING_CHUNK_BYTES
    )
    return stored(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    counts: DataFrame,
    score_keys: Callable[[DataFrame], DataFrame],
    broadcast_keys: int,
) -> DataFrame:
    """Return each document's `n_keys` and its total for each numeric column that `score_keys` adds to a key table.

    Scores for the `broadcast_keys` most frequent keys in `counts` are broadcast and cover most key occurrences. The
    remaining rare keys are scored separately and joined. The cutoff does not affect the result.
    """
    frequent_scores = score_keys(
        filter_most_frequent(counts, broadcast_keys).select("key")
    ).toArrow()
    score_columns = [name for name in frequent_scores.column_names if name != "key"]
    # Missing keys map to index -1, so append a zero to keep them out of the sums.
    score_arrays = {
        name: np.append(frequent_scores[name].to_numpy(), 0.0) for name in score_columns
    }
    shared_lookup = Shared((pd.Index(frequent_scores["key"].to_numpy()), score_arrays))

    def sum_frequent_scores(chunk: pa.RecordBatch) -> pa.RecordBatch:
        (key_index, scores), keys = shared_lookup.get(), extract_keys(chunk["text"])
        indices = key_index.get_indexer(keys.values)
        missing = np.flatnonzero(indices < 0)
        rare_keys = Ragged(keys.values[missing], np.searchsorted(missing, keys.offsets))
        sums = {
            name: np.add.reduceat(values[indices], keys.offsets[:-1])
            for name, values in scores.items()
        }
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_keys": keys.lengths(),
                "rare": rare_keys.to_lists(),
                **sums,
            }
        )

    schema = ", ".join(
        [
            "doc_id long, n_keys long, rare array<long>",
            *(f"{name} double" for name in score_columns),
        ]
    )
    partial_sums = stored(map_chunks(texts, sum_frequent_scores, schema))
    rare_keys = partial_sums.select("doc_id", explode("rare").alias("key"))
    rare_scores = salted_join(
        rare_keys, score_keys(rare_keys.select("key").distinct()), ["key"], "inner"
    )
    all_scores = partial_sums.drop("rare").unionByName(
        rare_scores.drop("key"), allowMissingColumns=True
    )
    return all_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *score_columns])
    )
