"""A compact store of token ids that gives random access to every token.

Ids are cut into chunks of eight bits, lowest first. Level 0 holds every id's
first chunk; a bitmap marks the ids that continue, whose next chunks make up
level 1, and so on. A directory of running counts over the bitmap finds an
id's place in the next level, so any token is read with one look per level and
nothing is decoded around it.

The store is a Parquet table, so it can lie wherever Spark writes. Each row is
a segment: whole documents in ascending doc_id order with their ids' levels.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.token_ids import WordEncoder
from marketlens.llm.workers import per_worker, text_slices

END_ID = 0
SEGMENT_TOKENS = 1 << 18
RANK_BITS = 512  # ids between two entries of a rank directory

SEGMENT_SCHEMA = ("part bigint, start bigint, tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
                  "chunks array<binary>, continues array<binary>, ranks array<binary>")


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of unsigned ids, by level."""
    chunks, continues, ranks = [], [], []
    left = ids.astype(np.uint32)
    while True:
        chunks.append((left & 255).astype(np.uint8).tobytes())
        more = left > 255
        if not more.any():
            return chunks, continues, ranks
        continues.append(np.packbits(more, bitorder="little").tobytes())
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32)
        ranks.append(np.concatenate(([0], np.cumsum(blocks)[:-1])).astype("<u4").tobytes())
        left = left[more] >> 8


def decode_levels(chunks: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(chunks[-1], dtype=np.uint8).astype(np.uint32)
    for chunk, bitmap in zip(reversed(chunks[:-1]), reversed(continues)):
        low = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << 8
        ids = low
    return ids


def token_at(chunks: list[bytes], continues: list[bytes], ranks: list[bytes], i: int) -> int:
    """The id at position ``i`` of a segment, without decoding others."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[i] << (8 * level)
        if level == len(continues) or not continues[level][i >> 3] >> (i & 7) & 1:
            return value
        block = i // RANK_BITS
        before = continues[level][block * RANK_BITS // 8:i // 8]
        inside = int.from_bytes(before, "little").bit_count() + (continues[level][i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
        i = int.from_bytes(ranks[level][4 * block:4 * block + 4], "little") + inside
    return value


def _segments(path: str, end_id: int, segment_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(f"encoder {path}", lambda: WordEncoder(path))
        end = np.array([end_id], dtype="<u4").tobytes()
        part, start, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            chunks, continues, ranks = encode_levels(np.frombuffer(b"".join(held), dtype="<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "tokens": size, "doc_ids": docs, "doc_tokens": [len(x) // 4 for x in held],
                "chunks": chunks, "continues": continues, "ranks": ranks}], schema=pa.schema([
                    ("part", pa.int64()), ("start", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_tokens", pa.list_(pa.int64())), ("chunks", pa.list_(pa.binary())),
                    ("continues", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]))

        for rows in text_slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                docs.append(doc_id)
                held.append(encoder.encode(text or "") + end)
                size += len(held[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    start, docs, held, size = start + size, [], [], 0
        if docs:
            yield segment()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Tokenise whole texts and write their ids in ascending doc_id order.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    a ``tokenizers`` file that every machine has, by default
    ``byte_bpe_50k.json`` in TOKENIZER_DIR. ``end_id`` follows every document;
    a null text counts as empty. Fails if ``path`` exists. Segments hold whole
    documents, so one very long document makes one longer segment.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segments(tokenizer, end_id, segment_tokens), SEGMENT_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_levels(row["chunks"], row["continues"]).astype("<u4")
            sizes = np.array(row["doc_tokens"], dtype=np.int64)
            ends = np.cumsum(sizes)
            packed = [ids[e - n:e].tobytes() for n, e in zip(sizes.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                 pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from a store: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are packed
    little-endian unsigned 32-bit integers. An empty store gives no rows.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file, so small enough to broadcast
    firsts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    placed = segments.join(F.broadcast(firsts), "part").withColumn("start", F.col("start") + F.col("first"))
    return placed.select("start", "doc_ids", "doc_tokens", "chunks", "continues").mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
