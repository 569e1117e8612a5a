"""Token ids of a corpus in files of patched frame-of-reference blocks.

A block holds up to BLOCK ids: their minimum, the others as offsets from it at a width that fits all
but the largest hundredth, and those exceptions with their places. Blocks are packed back to back;
their first bytes are indexed, so one can be read without the others. The files are Parquet: each row
is a segment of whole documents with its blocks, its documents' ids and lengths, and its place among
all ids of its shard. Shards are in order of document id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.pieces import TextEncoder

BLOCK = 4096
#: Percentage of the ids in a block that the packed width must fit.
FITTING = 99
#: A segment is closed once it has this many ids.
SEGMENT = 1 << 18
#: Minimum, number of ids, width in bits, number of exceptions.
HEADER = struct.Struct("<IHBH")

SEGMENT_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: The character by which a byte-level vocabulary writes each byte: printable ones stand for themselves.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = np.arange(256, dtype="<u2")
BYTE_CHARACTERS[[b for b in range(256) if b not in PRINTABLE]] = np.arange(256, 512 - len(PRINTABLE))


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """Encodes texts into ids of a byte-level tokenizer as little-endian 32-bit integers.

    Special tokens in a text are ordinary text.
    """
    tokenize = Tokenizer.from_file(tokenizer_file).model.tokenize

    def encode_words(words: list[str]) -> list[bytes]:
        # Byte 255 is in no UTF-8 text, so it can stand between words.
        data = np.frombuffer(b"\xff".join(map(str.encode, words)), dtype=np.uint8)
        written = BYTE_CHARACTERS[data].tobytes().decode("utf-16-le").split("\xff")
        ids, ends = [], [0]
        for word in written:
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids))
        data = np.array(ids, dtype="<u4").tobytes()
        return [data[4 * start : 4 * end] for start, end in zip(ends, ends[1:])]

    return TextEncoder(encode_words, remembered=160_000_000)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to BLOCK ids."""
    least = int(ids.min())
    offsets = (ids - np.uint32(least)).astype("<u4")
    width = int(np.partition(offsets, k := (len(ids) - 1) * FITTING // 100)[k]).bit_length()
    patched = np.flatnonzero(offsets >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(offsets.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join((
        HEADER.pack(least, len(ids), width, len(patched)), np.packbits(bits, bitorder="little").tobytes(),
        patched.astype("<u2").tobytes(), offsets[patched].tobytes(),
    ))


def unpack_block(data: memoryview) -> np.ndarray:
    """Ids of the block at the start of ``data``."""
    least, n, width, n_patched = HEADER.unpack_from(data)
    end = HEADER.size + (n * width + 7) // 8
    bits = np.zeros((n, 32), dtype=np.uint8)
    packed = np.frombuffer(data[HEADER.size : end], dtype=np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    offsets = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data[end : end + 2 * n_patched], dtype="<u2")
    offsets[places] = np.frombuffer(data[end + 2 * n_patched : end + 6 * n_patched], dtype="<u4")
    return offsets + np.uint32(least)


def _segment(shard: int, start: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    joined = np.concatenate(ids)
    blocks = [pack_block(joined[i : i + BLOCK]) for i in range(0, len(joined), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
    return {"shard": shard, "start": start, "doc_ids": doc_ids, "lengths": list(map(len, ids)), "block_starts": starts, "blocks": b"".join(blocks)}


def write_token_blocks(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to the new folder ``folder``.

    Documents are in ascending order of their integer id, null ids first; rows with the same id are
    in order of a hash of the text. A null or empty text gives the end id alone. Texts are moved
    once, to sort them; the ids go from the tokenizer into blocks at once.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end, schema = np.array([end_id], dtype="<u4").tobytes(), pa.schema(ARROW_SEGMENT)
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for name, encoded in zip(batch["id"], encoder.encode(x.as_py() for x in batch["text"])):
                doc_ids.append(name.as_py())
                ids.append(np.frombuffer(encoded + end, dtype="<u4"))
                size += len(ids[-1])
                if size >= SEGMENT:
                    yield pa.RecordBatch.from_pylist([_segment(shard, start, doc_ids, ids)], schema)
                    doc_ids, ids, start, size = [], [], start + size, 0
        if ids:
            yield pa.RecordBatch.from_pylist([_segment(shard, start, doc_ids, ids)], schema)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    rows.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text").mapInArrow(
        segments, SEGMENT_SCHEMA
    ).write.parquet(folder)


ARROW_SEGMENT = {
    "shard": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
    "block_starts": pa.list_(pa.int64()), "blocks": pa.binary(),
}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, from the files.

    ``start`` is the number of ids of all documents before it; the checksum covers the ids as
    little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = segments.groupBy("shard").agg(F.sum(size).alias("n")).orderBy("shard").collect()  # one row per shard
    before = dict(zip((row["shard"] for row in sizes), np.cumsum([0, *(row["n"] for row in sizes)]).tolist()))
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch[name][row] for name in batch.schema.names}
                blocks, starts = memoryview(segment["blocks"].as_buffer()), segment["block_starts"].as_py()
                ids = np.concatenate([unpack_block(blocks[start:]) for start in starts])
                lengths = segment["lengths"].as_py()
                ends = np.cumsum(lengths)
                first = before[segment["shard"].as_py()] + segment["start"].as_py()
                yield pa.RecordBatch.from_arrays([
                    segment["doc_ids"].values, pa.array(first + ends - lengths), pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), lengths)], pa.int64()),
                ], schema=schema)

    return segments.mapInArrow(documents, DOCUMENT_SCHEMA)
