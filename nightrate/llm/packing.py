"""Pack tokenized documents into fixed-length sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into independent streams of bounded
size, and each stream is packed with a fixed limit on the number of open sequences (Csirik and Johnson, 2001).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from nightrate.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from nightrate.llm.corpus import prepare_texts, map_chunks, stored
from nightrate.llm.tokens import TOKENIZING_CHUNK_BYTES, load_shared_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
MAX_OPEN_SEQUENCES = 1024
WAVES_PER_STREAM = 4


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of `capacity` tokens; the last may be shorter.

    `piece` is a zero-based index, `start` is the piece's token offset in the document, and `ids` holds little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing `eos_id`. Rows with a null id are
    dropped, and rows that share an id are treated as one document. Empty input returns no rows.
    """
    encoder = load_shared_encoder(tokenizer_file, eos_id)

    def tokenize_and_split(chunk: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = encoder.get().encode(chunk["text"])
        n_pieces = -(-token_ids.lengths() // capacity)
        rows = np.repeat(np.arange(len(token_ids)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            token_ids.lengths()[rows] - piece_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": Ragged(token_ids.values, lengths_to_offsets(lengths)).to_bytes(),
            }
        )

    return map_chunks(
        prepare_texts(documents),
        tokenize_and_split,
        PIECE_SCHEMA,
        TOKENIZING_CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_sequences: int = MAX_OPEN_SEQUENCES
) -> DataFrame:
    """Assign each (doc_id, piece, length) row a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Existing columns with those two names are replaced; all others pass through. Each stream is packed in batches
    (waves), sorted by descending length and small enough that sequences with long pieces stay open for the short ones.
    Wave assignment and tie-breaking use (doc_id, piece), so the result is independent of row order and partitioning.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    n_waves = pieces.count() // (2 * open_sequences) + 1
    wave = pmod(xxhash64("doc_id", "piece"), lit(n_waves))
    bucketed = pieces.select(wave.alias("wave"), struct("*").alias("row"))
    bucketed = bucketed.withColumn("stream", floor(col("wave") / WAVES_PER_STREAM))

    def pack_stream(stream: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(stream["row"])
        doc_ids, piece_indices, lengths = (
            rows[name].to_numpy() for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort(
            (piece_indices, doc_ids, -lengths, stream["wave"].to_numpy())
        )
        assignments = np.array(
            list(pack_best_fit(lengths[order].tolist(), capacity, open_sequences))
        )
        bin_ids, offsets = assignments[np.argsort(order)].T
        sequence_ids = (stream["stream"][0].as_py() << 32) + bin_ids
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    return bucketed.groupBy("stream").applyInArrow(
        pack_stream, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: Iterable[int], capacity: int, max_open: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin_id, offset) for each length in order, using the best-fitting open bin or a new one if none fits.

    If a new bin would exceed `max_open`, the fullest is closed permanently. Bit `n` of `free_space_mask` is set when an
    open bin has exactly `n` free slots, so both the best fit and the fullest bin are found by a lowest-set-bit lookup.
    """
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = n_open = n_bins = 0

    def pop_best_fit(required_space: int) -> tuple[int, int]:
        nonlocal free_space_mask, n_open
        candidate_mask = free_space_mask >> required_space
        free_space = (
            required_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bin_id = bins_by_free_space[free_space].pop()
        if not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        n_open -= 1
        return bin_id, free_space

    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} ids doesn't fit a sequence of {capacity}."
            )
        if free_space_mask >> length:
            bin_id, free_space = pop_best_fit(length)
        else:
            if n_open == max_open and length < capacity:
                pop_best_fit(0)
            bin_id, free_space = n_bins, capacity
            n_bins += 1
        yield bin_id, capacity - free_space
        if free_space > length:
            bins_by_free_space[free_space - length].append(bin_id)
            free_space_mask |= 1 << free_space - length
            n_open += 1
