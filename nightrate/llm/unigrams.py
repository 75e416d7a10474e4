"""A word unigram model with add-one smoothing, used as a baseline for a full language model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, signum

from nightrate.llm.arrays import Ragged, lengths_to_offsets
from nightrate.llm.corpus import prepare_texts
from nightrate.llm.key_totals import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from nightrate.llm.words import split_words

END_OF_TEXT = 0


@dataclass(frozen=True)
class UnigramModel:
    """Unigram token counts. Each text is tokenized into ASCII-lowercased words followed by an end-of-text token.

    A null or empty text has only the end-of-text token. Rows with a null id are dropped, and rows with the same id form
    one document. A model fitted on no documents has an empty vocabulary and assigns every token probability 1.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Count the tokens of all `documents`."""
        counts = count_keys(prepare_texts(documents), _tokenize)
        n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(
        self, documents: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return `n_tokens`, `n_known` (in-vocabulary tokens) and the total `log10_probability` per document."""
        totals = sum_over_keys(
            prepare_texts(documents),
            _tokenize,
            self.counts,
            self._price,
            broadcast_keys,
        )
        n_known = col("known").cast("long").alias("n_known")
        return totals.select(
            "doc_id", col("n_keys").alias("n_tokens"), n_known, "log10_probability"
        )

    def _price(self, tokens: DataFrame) -> DataFrame:
        counts = tokens.join(self.counts, "key", "left").fillna({"count": 0})
        probability = (col("count") + 1) / (self.n_tokens + self.n_distinct + 1)
        return counts.select(
            "key",
            signum("count").alias("known"),
            log10(probability).alias("log10_probability"),
        )


def _tokenize(texts: pa.Array) -> Ragged:
    words = split_words(pc.ascii_lower(texts)).hashes()
    tokens = np.insert(words.values.view(np.int64), words.offsets[1:], END_OF_TEXT)
    return Ragged(tokens, lengths_to_offsets(words.lengths() + 1))
