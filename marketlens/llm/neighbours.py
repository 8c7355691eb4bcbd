"""Nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to lists around centroids; vectors near a boundary go to
several lists. The nearest lists are found by walking a graph that links each
centroid with its neighbours, and lists much farther away than the nearest one
are skipped. How much farther, and how widely the graph is searched, depends on the
table: both are measured on some of the queries, whose true neighbours are
looked up among all vectors. The chosen lists are searched exactly.

One more coordinate gives all vectors the length of the longest, which turns
the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import scratch_path

NEIGHBOURS = 20
FIT_VECTORS = 20_000  # sample on which centroids are fitted, whatever the number of vectors
LIST_SIZE, MAX_LISTS = 4000, 1 << 14
PART_SIZE = 8192  # longer lists are searched in parts, by several tasks
# Neighbours that a centroid is linked with, centroids that a stored vector's walk keeps in view, and where walks start.
LINKS, WIDTH, STARTS = 16, 32, 64
ROWS_AT_ONCE, PAIRS_AT_ONCE = 64, 1 << 15
BALANCE = 0.1  # how much farther away a list looks for its size, as a share of the mean distance
COPY_RATIO, COPIES = 1.02, 2  # a vector also joins lists at most so much farther than its nearest
SEARCH_RATIO = 1.12  # a query also searches lists at most so much farther than its nearest, or more where recall needs it
RECALL, MEASURED = 0.95, 256  # share of true neighbours to reach, and the number of queries it is measured on
QUERY_BLOCK = 1 << 14  # a list's queries beyond so many are searched for by further tasks


def _lengthened(points: np.ndarray, length: float) -> np.ndarray:
    """Points with the further coordinate that gives them all this length."""
    return np.column_stack([points, np.sqrt(np.maximum(length ** 2 - (points ** 2).sum(axis=1), 0))])


def nearest_lists(graph: dict, points: np.ndarray, width: int, stored: bool) -> tuple[np.ndarray, np.ndarray]:
    """All lists in the order of their distance from each point, and the distances.

    The walk goes on from the ``width`` nearest centroids seen so far, until
    their neighbours are all known. Centroids that it never meets have an infinite
    distance. ``stored`` is set for stored vectors, which get the coordinate that
    makes up their length; queries get zero.
    """
    centroids, links = graph["centroids"], graph["links"]
    points = _lengthened(points, graph["length"]) if stored else np.column_stack([points, np.zeros(len(points))])
    far = np.full((len(points), len(centroids)), np.inf)
    new, left = np.zeros(far.shape, dtype=bool), np.ones(far.shape, dtype=bool)
    new[:, graph["starts"]] = True
    while new.any():
        rows, at = np.nonzero(new)
        for i in range(0, len(rows), PAIRS_AT_ONCE):
            row, to = rows[i:i + PAIRS_AT_ONCE], at[i:i + PAIRS_AT_ONCE]
            far[row, to] = ((centroids[to] - points[row]) ** 2).sum(axis=1)
        front = np.zeros_like(new)
        if width < len(centroids):
            front[np.arange(len(points))[:, None], np.argpartition(far, width - 1, axis=1)[:, :width]] = True
        else:
            front[:] = True
        front &= left & np.isfinite(far)
        left &= ~front
        rows, at = np.nonzero(front)
        new = np.zeros_like(front)
        new[np.repeat(rows, links.shape[1]), links[at].ravel()] = True
        new &= np.isinf(far)
    order = np.argsort(far, axis=1, kind="stable")
    return order, np.sqrt(np.take_along_axis(far, order, axis=1))


def _assigned(points: np.ndarray, centroids: np.ndarray, extra: np.ndarray | float) -> tuple[np.ndarray, float]:
    """Each point's centroid of least squared distance plus ``extra``, and the mean squared distance to the nearest."""
    found, total = np.empty(len(points), dtype=np.int64), 0.0
    squares, rows = (centroids ** 2).sum(axis=1), max(1, (1 << 22) // len(centroids))
    for i in range(0, len(points), rows):
        some = points[i:i + rows]
        far = squares - 2 * some @ centroids.T + (some ** 2).sum(axis=1)[:, None]
        total += far.min(axis=1).sum()
        found[i:i + rows] = np.argmin(far + extra, axis=1)
    return found, total / len(points)


def build_graph(sample: np.ndarray, lists: int, length: float) -> dict:
    """Balanced centroids of a sample, linked with their neighbours: large clusters look farther away the larger they are.

    The result holds plain arrays, which workers can read without this package.
    """
    points = _lengthened(sample, length)
    random = np.random.default_rng(3)
    lists = max(1, min(lists, len(points)))
    centroids = points[random.choice(len(points), lists, replace=False)]
    load, spread = np.ones(lists), 0.0
    for _ in range(12):
        nearest, spread = _assigned(points, centroids, BALANCE * max(spread, 1e-12) * load)
        counts = np.bincount(nearest, minlength=lists)
        load = 0.5 * load + 0.5 * counts * lists / len(points)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[random.integers(len(points), size=lists)])
    near = min(LINKS, lists - 1)
    links, squares, rows = np.zeros((lists, near + 1), dtype=np.int64), (centroids ** 2).sum(axis=1), max(1, (1 << 22) // lists)
    for i in range(0, lists, rows):
        far = squares - 2 * centroids[i:i + rows] @ centroids.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        links[i:i + rows, :near] = np.argsort(far, axis=1)[:, :near]
    links[:, near] = (np.arange(lists) + 1) % lists  # a ring keeps the graph connected
    starts = np.unique(np.linspace(0, lists - 1, STARTS).astype(np.int64))
    return {"centroids": centroids, "links": links, "starts": starts, "length": length}


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def _dealt(shared, ratio: float, width: int, most: int | None):
    """Repeats every row for each of its lists: stored vectors for at most ``most``, queries (None) for all near enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids, far = nearest_lists(shared.value, _matrix(part.column("embedding")), width, most is not None)
                chosen = (far <= ratio * far[:, :1] + 1e-12) & np.isfinite(far)
                if most:
                    chosen[:, most:] = False
                rows, places = np.nonzero(chosen)
                for i in range(0, len(rows), 8192):
                    some = rows[i:i + 8192]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some, places[i:i + 8192]]), *part.take(pa.array(some)).columns],
                                                     ["list", *part.schema.names])
    return run


def _closest(shared, most: int):
    """The ``most`` postings of a partition that score best for each of the shared queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        scores, lists, firsts, copies = np.empty((len(asked), 0)), *(np.empty((len(asked), 0), dtype=np.int64) for _ in range(3))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("ids")
            new = (batch.column("list").to_numpy(), pa.compute.list_element(ids, 0).to_numpy(), pa.compute.list_value_length(ids).to_numpy())
            scores = np.concatenate([scores, asked @ _matrix(batch.column("embedding")).T], axis=1)
            lists, firsts, copies = (np.concatenate([old, np.broadcast_to(x, (len(asked), len(x)))], axis=1)
                                     for old, x in zip((lists, firsts, copies), new))
            best = np.argsort(-scores, axis=1)[:, :most]
            scores, lists, firsts, copies = (np.take_along_axis(x, best, axis=1) for x in (scores, lists, firsts, copies))
        places = np.repeat(np.arange(len(asked)), scores.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (places, scores.ravel(), lists.ravel(), firsts.ravel(), copies.ravel())],
                                         ["place", "score", "list", "first", "copies"])
    return run


def _search_reach(postings: DataFrame, queries: DataFrame, graph: dict, k: int) -> tuple[float, int]:
    """How much farther than the nearest list queries must look to find the share RECALL of their true neighbours.

    With it comes the number of centroids that walks must keep in view to meet the lists within that distance.
    """
    lists = len(graph["centroids"])
    some = queries.orderBy("vector").limit(MEASURED).select("embedding").toArrow().column(0).combine_chunks()
    if not len(some) or lists == 1:
        return SEARCH_RATIO, lists
    asked, most = _matrix(some), (k + 1) * COPIES
    best = Window.partitionBy("place").orderBy(F.desc("score"), "first", "list")
    found = (postings.mapInArrow(_closest(postings.sparkSession.sparkContext.broadcast(asked), most),
                                 "place bigint, score double, list bigint, first bigint, copies bigint")
             .withColumn("n", F.row_number().over(best)).where(F.col("n") <= most).orderBy("place", "n").collect())
    ids, far = nearest_lists(graph, asked, lists, False)
    ratios = np.empty_like(far)
    np.put_along_axis(ratios, ids, far / np.maximum(far[:, :1], 1e-12), axis=1)
    needed: dict[tuple[int, int], tuple[float, int]] = {}  # by query and vector: ratio of its nearest list, number of equal vectors
    for r in found:
        before = needed.get((r.place, r.first), (np.inf, 0))[0]
        needed[r.place, r.first] = min(before, ratios[r.place, r.list]), r.copies
    wanted, left = [], np.full(len(asked), k + 1)
    for (place, _), (ratio, copies) in needed.items():  # best first
        wanted += [ratio] * min(copies, left[place])
        left[place] -= min(copies, left[place])
    ratio = max(SEARCH_RATIO, float(np.quantile(wanted, RECALL, method="higher")) + 1e-9)
    return ratio, min(lists, WIDTH + int(1.25 * (ratios <= ratio).sum(axis=1).max()))


def best_of_part(stored: np.ndarray, copies: list[list[int]], asked: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` best (score, vec_id) of stored vectors with ids ``copies``; ties go to smaller ids.

    Fast products choose the candidates. Their rounding depends on where a
    vector stands, so the candidates' scores are then summed up number by number.
    """
    found, firsts = [], np.array([ids[0] for ids in copies])
    error = 1e-13 * stored.shape[1] * np.sqrt((stored ** 2).sum(axis=1).max())
    for first in range(0, len(asked), 256):
        scores = asked[first:first + 256] @ stored.T
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
        for query, score, low in zip(asked[first:first + 256], scores, least):
            at = np.flatnonzero(score >= low - error * np.sqrt((query ** 2).sum()))
            exact = (stored[at] * query).sum(axis=1)
            order = np.lexsort((firsts[at], -exact))[:k]
            found.append(sorted(((float(exact[i]), vec_id) for i in order for vec_id in copies[at[i]]), key=lambda f: (-f[0], f[1]))[:k])
    return found


def _best(k: int):
    """A list part's ``k`` best candidates for each query, as vec_ids."""
    def run(postings: pa.Table, queries: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if postings.num_rows and queries.num_rows:
            stored, asked = (_matrix(t.column("embedding").combine_chunks()) for t in (postings, queries))
            for name, found in zip(queries.column("vector").to_pylist(), best_of_part(stored, postings.column("ids").to_pylist(), asked, k)):
                keys += [name] * len(found)
                scores += [s for s, _ in found]
                ids += [i for _, i in found]
        return pa.table({"vector": pa.array(keys, pa.string()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})
    return run


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by inner product.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. ``queries``
    is a condition that picks the rows to search for, among all rows. Returns
    query_id, rank (from 1), vec_id and score, computed in double precision on
    the vectors as given; equal scores rank by vec_id. The search is
    approximate in which lists it looks at. Vectors that are null or zero,
    hold null or non-finite numbers, or have another length than most take no
    part. Equal vectors are stored once, with the ``k`` + 1 smallest ids that
    any result can need. With fewer than ``k`` other vectors found, a query
    gets those; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors.select(F.col("vec_id").cast("bigint"), "embedding", F.coalesce(queries, F.lit(False)).alias("asked")))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square")).orderBy(F.desc("n")).first()
    results = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], results)
    # Two hashes, of the numbers in either order, name a vector.
    name = F.concat_ws(":", F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.reverse("embedding"))))
    usable = usable.where(F.size("embedding") == sizes["size"]).withColumn("vector", name)
    asked = usable.where("asked").select("vector", F.col("vec_id").alias("query_id"))
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (usable.select("vector", "vec_id", "embedding").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")))
    path = scratch_path(spark, "vectors")
    distinct.write.parquet(path)
    distinct = spark.read.schema(distinct.schema).parquet(path)

    sample = _matrix(distinct.orderBy("vector").limit(FIT_VECTORS).select("embedding").toArrow().column(0).combine_chunks())
    graph = build_graph(sample, min(MAX_LISTS, -(-distinct.count() // LIST_SIZE)), float(np.sqrt(sizes["square"])))
    shared = spark.sparkContext.broadcast(graph)
    kind = usable.schema["embedding"].dataType.simpleString()
    postings = distinct.select("ids", "embedding", F.xxhash64("vector").alias("salt")).mapInArrow(
        _dealt(shared, COPY_RATIO, WIDTH, COPIES), f"list bigint, ids array<bigint>, embedding {kind}, salt bigint")
    path = scratch_path(spark, "postings")
    postings.write.parquet(path)
    postings = spark.read.schema(postings.schema).parquet(path)
    searched = distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select("vector", "embedding")
    probes = searched.mapInArrow(_dealt(shared, *_search_reach(postings, searched, graph, k), None),
                                 f"list bigint, vector string, embedding {kind}")
    parts = (postings.groupBy("list").agg(F.ceil(F.count("*") / PART_SIZE).cast("int").alias("parts"))
             .join(probes.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks")), "list"))
    postings = postings.join(parts, "list").select("list", F.pmod("salt", "parts").cast("int").alias("part"), "ids", "embedding",
                                                   F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    probes = probes.join(parts, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vector", "embedding",
        F.pmod(F.xxhash64("vector"), "blocks").cast("int").alias("block"))
    found = postings.groupBy("list", "part", "block").cogroup(probes.groupBy("list", "part", "block")).applyInArrow(
        _best(k + 1), "vector string, vec_id bigint, score double")

    best = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    found = (found.groupBy("vector", "vec_id").agg(F.max("score").alias("score"))
             .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(found, "vector").where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
