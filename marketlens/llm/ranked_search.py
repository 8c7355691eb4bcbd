"""Ranked search of documents by the words of short query texts.

Documents are indexed in segments: for every query term the documents that hold
it and how often. A segment is searched one term at a time, the rarest first,
adding to one accumulator for each document. Once the terms still to come
cannot lift a new document to the k-th best score so far, no accumulator is
created any more; those that exist are brought to their exact scores. Every
segment starts from the k-th best score of those searched before it in the
same task.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.workers import text_slices
from marketlens.session import scratch_path

TOP = 10
# Text of one segment, and query text that is searched for at once, in bytes.
SEGMENT_BYTES, BLOCK_BYTES = 16 << 20, 4 << 20

SEGMENT_SCHEMA = ("docs bigint, words bigint, terms array<int>, documents_with array<int>, "
                  "doc_ids binary, doc_words binary, holders binary, times binary")
HIT_SCHEMA = "item bigint, doc_id bigint, score bigint"

# Terms are runs of ASCII digits and letters, read as lower case, and of all other characters beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in its order."""
    return text.translate(TERM_BYTES).split()


def _segments(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for rows in text_slices(batches, limit=SEGMENT_BYTES):
            ids, sizes, found, owners = [], [], array("i"), []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").cast(pa.binary())):
                words = terms(text.as_py() or b"")
                if words:
                    before = len(found)
                    found.extend([i for i in map(number.get, words) if i is not None])
                    owners.append(len(found) - before)
                    ids.append(doc_id)
                    sizes.append(len(words))
            keys = np.frombuffer(found, dtype=np.int32).astype(np.int64) * max(1, len(ids)) + np.repeat(np.arange(len(ids)), owners)
            keys, times = np.unique(keys, return_counts=True)
            held, counts = np.unique(keys // max(1, len(ids)), return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "docs": len(ids), "words": sum(sizes), "terms": held.tolist(), "documents_with": counts.tolist(),
                "doc_ids": np.array(ids, dtype="<i8").tobytes(), "doc_words": np.array(sizes, dtype="<i8").tobytes(),
                "holders": (keys % max(1, len(ids))).astype("<i4").tobytes(), "times": times.astype("<i4").tobytes()}],
                schema=pa.schema([("docs", pa.int64()), ("words", pa.int64()), ("terms", pa.list_(pa.int32())),
                                  ("documents_with", pa.list_(pa.int32())), ("doc_ids", pa.binary()), ("doc_words", pa.binary()),
                                  ("holders", pa.binary()), ("times", pa.binary())]))
    return run


def best_of_segment(wanted: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], docs: int,
                    top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by position) that may be among the best, with their exact scores.

    ``wanted`` are (term, factor) with the rarest first, ``postings`` each
    term's documents and what one occurrence in the query adds to them.
    ``least`` is a score that ``top`` other documents are known to reach.
    """
    held = [(factor, *postings[term]) for term, factor in wanted if factor and term in postings]
    bounds = [factor * int(gain.max()) for factor, _, gain in held]
    coming, growing = sum(bounds), True
    scores = np.zeros(docs, dtype=np.int64)
    for (factor, where, gain), bound in zip(held, bounds):
        if growing and coming < least:
            growing = False
        if not growing:
            known = scores[where] > 0
            where, gain = where[known], gain[known]
        scores[where] += factor * gain
        coming -= bound
        if growing and coming < scores.max(initial=0) and np.count_nonzero(scores) >= top:
            least = max(least, int(np.partition(scores, -top)[-top]))
    found = np.flatnonzero(scores)
    return found, scores[found]


def _hits(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, total_docs, total_words = shared.value
        best = {item: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for item, _ in items}
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = np.frombuffer(row["doc_ids"], dtype="<i8"), np.frombuffer(row["doc_words"], dtype="<i8")
                where, times = np.frombuffer(row["holders"], dtype="<i4"), np.frombuffer(row["times"], dtype="<i4").astype(np.int64)
                length = 25 + 75 * sizes * total_docs // max(1, total_words)
                gain = 1_000_000_000 * times // (1000 * times + 8 * length[where])
                ends = np.cumsum(row["documents_with"], dtype=np.int64).tolist()
                postings = {t: (where[e - n:e], gain[e - n:e]) for t, n, e in zip(row["terms"], row["documents_with"], ends)}
                for item, wanted in items:
                    old_ids, old_scores = best[item]
                    least = int(old_scores[-1]) if len(old_scores) == top else 0
                    found, scores = best_of_segment(wanted, postings, len(ids), top, least)
                    all_ids, all_scores = np.concatenate((old_ids, ids[found])), np.concatenate((old_scores, scores))
                    order = np.lexsort((all_ids, -all_scores))[:top]
                    best[item] = all_ids[order], all_scores[order]
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             ["item", "doc_id", "score"])
    return run


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Query texts as terms, in blocks of bounded size."""
    block, size = [], 0
    for item, text in queries.toLocalIterator():
        block.append((item, terms((text or "").encode())))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, words in block for t in words}))}
    path = scratch_path(spark, "search-index")
    docs.mapInArrow(_segments(spark.sparkContext.broadcast(vocabulary)), SEGMENT_SCHEMA).write.parquet(path)
    index = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    total = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = (index.select(F.inline(F.arrays_zip("terms", "documents_with"))).groupBy("terms")
            .agg(F.sum("documents_with")).collect())  # at most the block's terms
    weight = {term: math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for term, n in held}
    items = []
    for item, words in block:
        times = Counter(i for i in map(vocabulary.get, words) if i in weight)
        items.append((item, [(t, weight[t] * times[t]) for t in sorted(times, key=lambda t: (-weight[t], t))]))
    shared = spark.sparkContext.broadcast((items, total[0], total[1]))
    return index.select("terms", "documents_with", "doc_ids", "doc_words", "holders", "times").mapInArrow(_hits(shared, top), HIT_SCHEMA)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents that match each query text best.

    Reads ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    queries; other columns are ignored. Terms count by how rare they are and
    how often a document of its length holds them:

    - weight of a term: floor(1000 ln((2N + 2) / (2 df + 1))), for N documents
      with any term, df of them with this one;
    - score: sum over the query's terms, repeats included, of weight x
      (10^9 tf div (1000 tf + 8 m)), with m = 25 + 75 x (words of the document) x N div
      (words of all documents).

    Returns item_id, rank (from 1), doc_id and score for scores above 0; equal
    scores go by ascending doc_id. Null and empty texts match nothing, neither do queries
    without terms. Queries with the same item_id are one query if their texts
    are equal, too; otherwise their texts are joined, smallest first; those
    without an item_id are left out. Repeated documents are ranked each on
    their own. Query texts are searched for in blocks of bounded size.
    """
    texts = (queries.where("item_id is not null").select("item_id", "text").distinct().groupBy("item_id")
             .agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")))
    found: DataFrame | None = None
    for block in _blocks(texts):
        hits = _search_block(docs.select(F.col("doc_id").cast("bigint"), "text"), block, top)
        found = hits if found is None else found.union(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("item").alias("item_id"), "rank", "doc_id", "score"))
