"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every distinct shingle set gets a signature of 64 coordinates; two sets agree
in a coordinate with a probability equal to their similarity. Sets are posted
under their coordinate-value pairs, and pairs of sets that agree often enough
are confirmed on their full shingle sets.

What keeps the join small:

- Equal sets are one entry; copies are only mapped back at the end.
- Prefixes: sets that agree in ``min_matches`` of 64 coordinates share one of
  any 64 - min_matches + 1 of them, so only that many are posted, the rarest
  first. Values that many documents share through a common passage are left
  out that way, while no pair above the threshold is.
- Within a posting list everything is first compared with its smallest member.
  Lists whose members then lie in one component are done. The documents of the
  other lists are posted once more, under their rarest shingles: similar sets
  share one of those for certain. There everything is compared with the most
  typical member first. Only then do members of different components meet, if
  short bit patterns of their sets leave the link possible. So a large group of
  near copies makes a multiple of its size in pairs, not its square.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.shingles import WordHasher, constants, mix, shingle_sets
from marketlens.llm.workers import per_worker, text_slices
from marketlens.session import scratch_path

WORDS_PER_SHINGLE = 5
MIN_SIMILARITY = 0.85
COORDINATES = 64
# Size of the table of value frequencies, whatever the size of the corpus.
FREQUENCY_SLOTS = 1 << 18

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>"
SET_SCHEMA = "doc_id bigint, shingles array<bigint>, parity array<bigint>"
PARITY_WORDS = 8


def least_matches(similarity: float) -> int:
    """Coordinates in which sets of a similarity agree at least: five standard deviations below the average."""
    return max(1, math.floor(COORDINATES * similarity - 5 * math.sqrt(COORDINATES * similarity * (1 - similarity))))


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    hasher = per_worker("word_hasher", WordHasher)
    for part in text_slices(batches):
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]
        yield part.column("doc_id"), shingle_sets(texts, hasher, width)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xor, factor = constants(COORDINATES, 11), constants(COORDINATES, 13)
        for ids, sets in _sets(batches, width):
            keys, rows = [], []
            for s in sets:
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                low = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
                for i in range(0, len(s), 4096):  # bounds the work table for very long texts
                    low = np.minimum(low, ((s[i:i + 4096, None] ^ xor) * factor).min(axis=0))
                rows.append(mix(low ^ factor))  # the coordinate's number becomes part of the value
            flat = pa.array(np.concatenate(rows).view(np.int64))
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _parity(hashes: np.ndarray) -> np.ndarray:
    """512 bits, each telling whether an odd number of hashes falls on it.

    The bits in which two sets differ are at most as many as the hashes that
    only one of them has.
    """
    counts = np.bincount((hashes & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, width):
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            flat = pa.array(np.concatenate(sets).view(np.int64))
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * PARITY_WORDS),
                                              pa.array(np.concatenate([_parity(s) for s in sets])))
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), flat), parity],
                                             ["doc_id", "shingles", "parity"])
    return run


def _rarest(frequency, column: str, length):
    """Each row's ``length(n)`` rarest of n hashes, by one order for all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value.astype(np.uint64)
        for batch in batches:
            lists = batch.column(column)
            values = lists.flatten().to_numpy().view(np.uint64)
            order = (counts[values & np.uint64(FREQUENCY_SLOTS - 1)] << np.uint64(32)) | (values >> np.uint64(32))
            ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
            chosen, ids, first = [values[:0]], [], 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                n = length(end - first)
                chosen.append(values[first:end][np.argsort(order[first:end])[:n]])
                ids += [doc_id] * len(chosen[-1])
                first = end
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).view(np.int64)), pa.array(ids, pa.int64())],
                                             ["value", "doc_id"])
    return run


def _postings(hashes: DataFrame, column: str, length) -> DataFrame:
    """Documents posted under their rarest hashes: (value, doc_id).

    How common a hash is comes from a table of fixed size, in which hashes
    share slots. Slots only decide the order, which is the same for all
    documents, so sharing costs no pair.
    """
    slots = (hashes.select(F.explode(column).alias("v"))
             .groupBy(F.col("v").bitwiseAND(FREQUENCY_SLOTS - 1).alias("slot")).count().toPandas())
    counts = np.zeros(FREQUENCY_SLOTS, dtype=np.int64)
    counts[slots["slot"].to_numpy(dtype=np.int64)] = slots["count"]
    frequency = hashes.sparkSession.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32))
    return hashes.mapInArrow(_rarest(frequency, column, length), "value bigint, doc_id bigint")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_signature(signature: str) -> Column:
    """One byte of each coordinate: equal coordinates stay equal, others rarely become so."""
    return F.transform(signature, lambda v: (v.bitwiseAND(F.lit(255).cast("bigint")) - 128).cast("tinyint"))


def _confirmed(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, width: int, percent: int,
               min_matches: int) -> DataFrame:
    """Pairs whose signatures agree often enough and whose full sets are similar enough.

    Pairs travel with short signatures, an eighth in size, which agree at least as often as full ones.
    """
    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(F.col("doc_id").alias(side), F.col("short").alias(f"signature_{side}")), side)
    agree = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = _saved(pairs.where(agree >= min_matches).select("a", "b"), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _saved(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets(width), SET_SCHEMA), "sets")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return pairs.where(100 * shared >= percent * union).select("a", "b")


def _labelled(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings with each document's component and that of its list's first document."""
    named = (postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    main = named.where("doc_id = first").select("value", F.col("component").alias("main"))
    return named.join(main, "value")


def _remaining(sets: DataFrame, percent: int) -> DataFrame:
    """Posts full sets under their rarest shingles: (value, doc_id, first, size, parity).

    Sets of the wanted similarity have one of those in common. Sets with too
    many shingles of their own to be similar to any other are left out. ``first`` is the list's
    set with the fewest shingles of its own: in a group of edited copies, the
    one nearest to the original.
    """
    own = (sets.select("doc_id", F.explode("shingles").alias("value")).groupBy("value")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    sizes = (sets.select("doc_id", F.size("shingles").alias("size"), "parity").join(own, "doc_id", "left")
             .withColumn("own", F.coalesce("own", F.lit(0))).where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size")))
    posted = _saved(_postings(sets, "shingles", lambda n: n - -(-percent * n // 100) + 1).join(sizes, "doc_id"), "postings")
    firsts = (posted.groupBy("value").agg(F.min(F.struct("own", "doc_id")).alias("f"), F.count("*").alias("n"))
              .where("n > 1").select("value", F.col("f.doc_id").alias("first")))
    return posted.join(firsts, "value")


def near_duplicates(docs: DataFrame, width: int = WORDS_PER_SHINGLE, similarity: float = MIN_SIMILARITY,
                    min_matches: int | None = None) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Documents are linked when their sets of ``width``-word shingles
    have a Jaccard similarity of at least ``similarity`` (in whole percent);
    groups are what links connect, directly or through others. ``min_matches``
    follows from the similarity unless given. Returns one row
    per document: doc_id, n_shingles (size of its set), component_id (the
    group's smallest doc_id) and kept (true for that document). Null, empty
    and blank texts have no shingles and link with nothing; equal texts always
    share a group; an empty table gives an empty result.
    """
    percent = round(100 * similarity)
    min_matches = min_matches or least_matches(percent / 100)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = _saved(docs.mapInArrow(_signatures(width), SIGNATURE_SCHEMA), "signatures")
    classes = _saved(signed.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("doc_id")), "classes")
    signatures = _saved(signed.join(classes.select("doc_id"), "doc_id", "left_semi")
                        .where("set_key is not null").select("doc_id", "signature", short_signature("signature").alias("short")),
                        "representatives")

    postings = _postings(signatures, "signature", lambda n: n - min_matches + 1)
    lists = postings.groupBy("value").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    postings = _saved(postings.join(lists, "value"), "postings")

    def confirmed(pairs: DataFrame, purpose: str) -> DataFrame:
        return _saved(_confirmed(pairs, signatures, docs, width, percent, min_matches), purpose)

    links = confirmed(postings.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
                      .distinct(), "links")
    groups = components(links)

    # A list of two has no other pair; longer ones may hold links between components.
    named = _labelled(postings.where("n > 2"), groups)
    open_lists = named.where("component <> main").select("value").distinct()
    unsure = named.join(open_lists, "value", "left_semi").select("doc_id").distinct()
    sets = _saved(docs.join(unsure, "doc_id", "left_semi").mapInArrow(_full_sets(width), SET_SCHEMA), "sets")
    lists = _saved(_remaining(sets, percent), "lists")
    x = lists.select("value", F.col("doc_id").alias("first"), F.col("size").alias("x_size"), F.col("parity").alias("x_parity"))
    differ = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("x_parity", F.lit(i)))) for i in range(PARITY_WORDS))
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("x_size"))
    links = links.union(confirmed(_labelled(lists, groups).where("component <> main").join(x, ["value", "first"])
                                  .where(possible).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), "links"))
    groups = components(links)

    named = _saved(_labelled(lists, groups).where("doc_id <> first"), "named")
    apart = named.where("component <> main").select("value", F.col("doc_id").alias("x"), F.col("component").alias("x_component"),
                                                    F.col("size").alias("x_size"), F.col("parity").alias("x_parity"))
    across = (apart.join(named, "value").where("component <> x_component and (component = main or x < doc_id)").where(possible)
              .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct())
    links = links.union(confirmed(across, "links"))
    groups = components(links).withColumnRenamed("node", "first_id")

    members = classes.withColumnRenamed("doc_id", "first_id").join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(members, "set_key", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
