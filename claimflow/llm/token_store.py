"""Token ids in compressed bit-plane files.

Documents are sorted by id and written as chunks of whole documents.  Inside a
chunk the ids, unsigned 32-bit integers, are cut into blocks of fixed size;
each block is transposed into byte planes (all lowest bytes, then all second
bytes, ...), in which alike bytes meet, and each plane is compressed with
zstandard.  The chunk's index tells where each compressed plane ends.  Chunks
are rows of a Parquet table, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.bpe import byte_symbols
from claimflow.llm.pieces import Remembered, encode_lists, pieces
from claimflow.llm.tables import text_of
from claimflow.sources.storage import new_scratch_dir

END = 2
BLOCK_IDS = 1 << 14
#: A chunk is closed at the first document end after so many ids.
CHUNK_IDS = 1 << 18
CHUNKS = "shard int, chunk int, n_ids long, doc_ids array<long>, doc_lengths array<long>, plane_ends array<long>, planes binary"


@lru_cache(maxsize=2)
def library_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> Remembered:
    """Ids of pieces from the library's model; that skips splitting each piece again."""
    tokenizer = library_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    special = {t.content: [i] for i, t in tokenizer.get_added_tokens_decoder().items()}
    shown = {byte: symbol for symbol, byte in byte_symbols().items()}

    def encode(words: list[str]) -> list[list[int]]:
        return [special.get(w) or [t.id for t in tokenize(w.encode().decode("latin-1").translate(shown))] for w in words]

    return Remembered(encode)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of all blocks, and the offsets at which they end."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = [
        squeeze(np.ascontiguousarray(plane).tobytes())
        for a in range(0, len(ids), BLOCK_IDS)
        for plane in ids[a : a + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64).tolist()


def unpack(planes: bytes, ends: list[int]) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(expand(planes[a:b]), np.uint8) for a, b in zip([0, *ends], ends)]
    blocks = [np.ascontiguousarray(np.stack(parts[i : i + 4], axis=1)).view("<u4").ravel() for i in range(0, len(parts), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _chunks(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Chunk rows of one shard, from the pieces of its documents in order."""
    from pyspark import TaskContext

    shard, chunk = TaskContext.get().partitionId(), 0
    docs: list = []
    parts: list[np.ndarray] = []
    size = 0

    def close() -> pa.RecordBatch:
        planes, ends = pack(np.concatenate(parts))
        row = [shard, chunk, size, docs, [len(p) for p in parts], ends, planes]
        kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

    for batch in batches:
        coded = encode_lists(batch["pieces"], library_encoder(definition))
        ids, ends = coded.values.to_numpy(), coded.offsets.to_numpy()
        for doc_id, a, b in zip(batch["doc_id"].to_pylist(), ends, ends[1:]):
            docs.append(doc_id)
            parts.append(np.append(ids[a:b], END).astype("<u4"))
            size += len(parts[-1])
            if size >= CHUNK_IDS:
                yield close()
                docs, parts, size, chunk = [], [], 0, chunk + 1
    if docs:
        yield close()


def write_tokens(docs: DataFrame, definition: str, path: str) -> None:
    """Encode ``docs`` and write their ids, each document closed by id 2, in ascending doc_id order.

    Null texts are empty; null ids come first; rows with the same id are
    ordered by their text.
    """
    tie = F.xxhash64("text")
    special = [t.content for t in library_tokenizer(definition).get_added_tokens_decoder().values()]
    (
        docs.select("doc_id", text_of(docs).alias("text"))
        .repartitionByRange(F.col("doc_id"), tie)
        .sortWithinPartitions("doc_id", tie)
        .select("doc_id", pieces(F.col("text"), special).alias("pieces"))
        .mapInArrow(lambda batches: _chunks(batches, definition), CHUNKS)
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document (doc_id, start, n_tokens, ids_crc32); ``start`` counts the ids of all documents before it."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shard_start"))
    order = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunks.select("shard", "chunk", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("chunk_start"))
        .join(shards, "shard")
        .select("shard", "chunk", (F.col("shard_start") + F.col("chunk_start")).alias("start"))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch[name][row].as_py() for name in batch.schema.names}
                lengths = np.array(at["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(at["planes"], at["plane_ends"])
                sums = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, lengths)]
                columns = [
                    pa.array(at["doc_ids"], pa.int64()),
                    pa.array([at["shard"]] * len(sums), pa.int32()),
                    pa.array([at["chunk"]] * len(sums), pa.int32()),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "chunk", "offset", "n_tokens", "ids_crc32"])

    read = chunks.mapInArrow(documents, "doc_id long, shard int, chunk int, offset long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def store_and_read(docs: DataFrame, definition: str) -> DataFrame:
    """Write the documents' tokens to a new folder under the checkpoint folder and read them back."""
    path = new_scratch_dir(docs.sparkSession, "tokens")
    write_tokens(docs, definition, path)
    return read_tokens(docs.sparkSession, path)
