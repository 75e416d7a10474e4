"""Read and write a corpus as compressed shards of token ids.

A folder contains the shard files and a Parquet table, `manifest`, that lists them in document order. Shard layout:

    "NRI1" | document count, block count, tokens per block | document ids | token count of each document
    | size of each block in bytes | CRC-32 of the preceding bytes | blocks encoded by `range_coder`

All integers are little-endian. Each task attempt writes to unique file names, and Spark commits the manifest,
so orphaned files from a lost executor are never read.
"""

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightrate.llm.arrays import Ragged, lengths_to_offsets
from nightrate.llm.corpus import (
    Batches,
    prepare_texts,
    estimate_num_partitions,
    stored,
    stream_chunks,
)
from nightrate.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from nightrate.llm.tokens import (
    TOKEN_ID_DTYPE,
    TOKENIZING_CHUNK_BYTES,
    Encoder,
    load_shared_encoder,
)
from nightrate.operators.ranking import with_running_total
from nightrate.operators.sizing import MAX_TASKS
from nightrate.sources import storage
from nightrate.sources.tables import TableFolder

MAGIC = b"NRI1"
HEADER_FORMAT = "<4sIII"
COUNTS_BYTES = struct.calcsize(HEADER_FORMAT)
CHECKSUM_BYTES = 4
# Target amount of text per task, and the token count at which a task rolls over to a new shard.
TASK_TEXT_BYTES = 20 << 20
TOKENS_PER_SHARD = 10_000_000


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_ids: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to `folder` in `doc_id` order and return the manifest.

    The manifest has one row per shard with `file`, `first_doc_id`, `n_docs`, `n_tokens`, `n_bytes` and `start` (the
    token count of all preceding shards). Writing again overwrites the manifest; old shards remain, but are unlisted.

    A null or empty text is encoded as just `end_id`. Rows with a null id are dropped, and rows with the same id are
    treated as one document. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    texts = prepare_texts(documents)
    encoder = load_shared_encoder(tokenizer_file, end_id)
    storage.make_folder(spark, folder)
    output_path = storage.qualify_path(spark, folder)

    def write_partition(chunks: Batches) -> Batches:
        while manifest_row := _write_shard(
            output_path, chunks, encoder.get(), shard_ids
        ):
            yield pa.RecordBatch.from_pylist([manifest_row])

    partitioned = texts.repartitionByRange(
        min(estimate_num_partitions(texts, TASK_TEXT_BYTES), MAX_TASKS), "doc_id"
    )
    schema = "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long"
    shards = stored(
        stream_chunks(
            partitioned.sortWithinPartitions("doc_id"),
            write_partition,
            schema,
            TOKENIZING_CHUNK_BYTES,
        )
    )
    shards = with_running_total(shards, [], ["first_doc_id"], col("n_tokens"), "start")
    return TableFolder(spark, folder).write(
        "manifest", shards.withColumn("start", col("start") - col("n_tokens"))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in `folder`, with `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt shard fails the job.
    """
    manifest = TableFolder(spark, folder).read("manifest")
    input_path = storage.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            filesystem, shard_path = storage.task_filesystem(
                storage.join_path(input_path, shard["file"])
            )
            with filesystem.open_input_stream(shard_path) as file:
                doc_ids, token_ids = decode_shard(file.read())
            starts = shard["start"] + token_ids.offsets[:-1]
            table = pa.table(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": token_ids.lengths(),
                    "ids": token_ids.to_bytes(),
                }
            )
            yield from table.to_batches(max_chunksize=512)

    partitioned_manifest = manifest.select("file", "start").repartition(
        min(max(manifest.count(), 1), MAX_TASKS)
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_shard(doc_ids: np.ndarray, token_ids: Ragged) -> bytes:
    """Serialize documents' token ids as a shard. Blocks have equal token counts; the last one is zero-padded."""
    n_blocks = -(-len(token_ids.values) // MAX_BLOCK_IDS)
    tokens_per_block = -(-len(token_ids.values) // n_blocks)
    blocks = encode_blocks(
        np.pad(
            token_ids.values, (0, n_blocks * tokens_per_block - len(token_ids.values))
        ).reshape(n_blocks, -1)
    )
    metadata = np.concatenate(
        [doc_ids, token_ids.lengths(), [len(block) for block in blocks]], dtype="<i8"
    )
    header = (
        struct.pack(HEADER_FORMAT, MAGIC, len(doc_ids), n_blocks, tokens_per_block)
        + metadata.tobytes()
    )
    return b"".join([header, _checksum(header), *blocks])


def decode_shard(shard: bytes) -> tuple[np.ndarray, Ragged]:
    """Deserialize a shard from `encode_shard` into its document ids and token ids."""
    if len(shard) < COUNTS_BYTES or not shard.startswith(MAGIC):
        raise CorruptDataError("This is not a file of token ids.")
    _, n_docs, n_blocks, tokens_per_block = struct.unpack_from(HEADER_FORMAT, shard)
    header_end = COUNTS_BYTES + 8 * (2 * n_docs + n_blocks)
    if shard[header_end : header_end + CHECKSUM_BYTES] != _checksum(shard[:header_end]):
        raise CorruptDataError(
            "The header of a file of token ids doesn't match its checksum."
        )
    metadata = np.frombuffer(shard[COUNTS_BYTES:header_end], "<i8")
    doc_ids, lengths, block_bytes = np.split(metadata, [n_docs, 2 * n_docs])
    block_offsets = header_end + CHECKSUM_BYTES + lengths_to_offsets(block_bytes)
    blocks = decode_blocks(
        [shard[start:end] for start, end in zip(block_offsets, block_offsets[1:])],
        tokens_per_block,
    )
    return doc_ids, Ragged(
        blocks.reshape(-1)[: lengths.sum()], lengths_to_offsets(lengths)
    )


def _checksum(header: bytes) -> bytes:
    return zlib.crc32(header).to_bytes(CHECKSUM_BYTES, "little")


def _write_shard(
    folder: str, chunks: Batches, encoder: Encoder, shard_ids: int
) -> dict | None:
    """Write the next chunks of documents as one shard. Return its manifest row, or None if `chunks` is exhausted."""
    doc_ids, lengths, buffer = [], [], bytearray()
    for chunk in chunks:
        token_ids = encoder.encode(chunk["text"])
        doc_ids += chunk["doc_id"].to_pylist()
        lengths += token_ids.lengths().tolist()
        buffer += token_ids.values.data
        if len(buffer) >= shard_ids * TOKEN_ID_DTYPE.itemsize:
            break
    if not doc_ids:
        return None
    shard = encode_shard(
        np.array(doc_ids),
        Ragged(np.frombuffer(buffer, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)),
    )
    filename = f"shard-{doc_ids[0]}-{uuid.uuid4().hex}.ids"
    filesystem, shard_path = storage.task_filesystem(
        storage.join_path(folder, filename)
    )
    with filesystem.open_output_stream(shard_path) as file:
        file.write(shard)
    stats = {"n_docs": len(doc_ids), "n_tokens": sum(lengths), "n_bytes": len(shard)}
    return {"file": filename, "first_doc_id": doc_ids[0], **stats}
