"""Packs tokenised documents into as few windows as possible, whole wherever they fit.

The plan follows the linear grouping scheme for bin packing. Long pieces are
sorted by length and cut into groups of equally many; within a group every
length is rounded up to the longest. That leaves a few sizes, for which the best
mix of window configurations is found. Then the actual pieces take the places
of their groups, and short pieces go, longest first, where they fit best.

No document takes part in planning. Lengths are whole numbers up to the window's,
so the plan needs only how many pieces have each length, and it treats equal
windows as one entry with a count. Its size depends on the window's length, not on
the corpus. A piece then finds its place by its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.token_ids import WordEncoder
from marketlens.llm.workers import per_worker, text_slices
from marketlens.session import scratch_path

WINDOW = 4096
END_ID = 1
GROUPS = 40
# A piece is long if at most so many of its length fit into one window.
LONG_PIECES = 7
BROADCAST_ROWS = 500_000

PIECE_SCHEMA = "part bigint, nth bigint, doc_id bigint, piece int, start bigint, length int, ids binary"


def best_configurations(sizes: list[int], demand: list[int], window: int) -> list[tuple[list[int], int]]:
    """How often to use which configuration, (places for each size, windows), to cover most of the demand.

    Solves the covering problem over all configurations by column generation:
    the simplex method prices each size, and a knapsack over the window finds a
    configuration worth more than one window. Parts of windows are dropped at the
    end, so at most one window for each size is left open in demand.
    """
    n = len(sizes)
    basis = np.diag([float(window // s) for s in sizes])
    for _ in range(50 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        worth, choice = np.zeros(window + 1), []
        for _ in range(window // min(sizes)):  # one more piece in each pass
            options = np.full((n + 1, window + 1), -np.inf)
            options[n] = worth
            for i, size in enumerate(sizes):
                options[i, size:] = worth[:window + 1 - size] + price[i]
            choice.append(options.argmax(axis=0))
            worth = options.max(axis=0)
        if worth[window] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), window
        for picks in reversed(choice):
            if picks[room] < n:
                column[picks[room]] += 1
                room -= sizes[picks[room]]
        used, change = np.linalg.solve(basis, np.array(demand, dtype=float)), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    used = np.linalg.solve(basis, np.array(demand, dtype=float))
    return [(basis[:, j].astype(int).tolist(), int(used[j] + 1e-6)) for j in range(n) if used[j] >= 1 - 1e-6]


class WindowPlan:
    """Places for all pieces of a corpus, from the number of pieces of each length.

    Equal windows are one run: [how many, free room, [(length, number of the first piece, offset), ...]].
    The k-th window of a run holds the k-th piece from each of those numbers on.
    """

    def __init__(self, counts: dict[int, int], window: int = WINDOW, groups: int = GROUPS):
        self.window, self.runs = window, []
        self.free: dict[int, list[list]] = {}
        self.rooms: list[int] = []  # free rooms with runs, ascending
        self.placed = dict.fromkeys(counts, 0)
        left = dict(counts)
        long = sorted((n for n in counts if n * (LONG_PIECES + 1) > window and n < window), reverse=True)
        if long:
            self._grouped(long, left, groups)
        for length in sorted(left, reverse=True):
            self._best_fit(length, left[length])
        self.runs += [run for room in self.rooms for run in self.free[room]]

    def _grouped(self, long: list[int], left: dict[int, int], groups: int) -> None:
        """Give long pieces the places of the best configurations; ``left`` keeps the rest."""
        total = sum(left[n] for n in long)
        cuts = np.diff([total * g // min(groups, total) for g in range(min(groups, total) + 1)]).tolist()
        members, at = [], iter([[n, left[n]] for n in long])
        now = next(at)
        for wanted in cuts:
            group = []
            while wanted:
                if not now[1]:
                    now = next(at)
                take = min(wanted, now[1])
                group.append([now[0], take])
                now[1] -= take
                wanted -= take
            members.append(group)
        sizes = sorted({g[0][0] for g in members}, reverse=True)
        queues = {s: [m for g in members if g[0][0] == s for m in g] for s in sizes}
        demand = [sum(c for _, c in queues[s]) for s in sizes]
        for places, windows in best_configurations(sizes, demand, self.window):
            wanted = [s for s, k in zip(sizes, places) for _ in range(k)]
            runs = [[windows, self.window, []]]
            for size in wanted:
                runs = [part for run in runs for part in self._filled(run, queues[size], left)]
            for run in runs:
                self._open(run)

    def _filled(self, run: list, queue: list[list[int]], left: dict[int, int]) -> Iterator[list]:
        """Add one piece of the queue to each window of a run, splitting it where lengths change."""
        while run[0]:
            if not queue:
                yield run
                return
            length, count = queue[0]
            take = min(count, run[0])
            head, run = self._split(run, take)
            yield self._with(head, length)
            left[length] -= take
            queue[0][1] -= take
            if not queue[0][1]:
                queue.pop(0)

    @staticmethod
    def _split(run: list, n: int) -> tuple[list, list]:
        return [n, run[1], run[2]], [run[0] - n, run[1], [(length, first + n, at) for length, first, at in run[2]]]

    def _with(self, run: list, length: int) -> list:
        first = self.placed[length]
        self.placed[length] += run[0]
        return [run[0], run[1] - length, [*run[2], (length, first, self.window - run[1])]]

    def _open(self, run: list) -> None:
        if run[1] == 0:
            self.runs.append(run)
            return
        if not self.free.get(run[1]):
            insort(self.rooms, run[1])
        self.free.setdefault(run[1], []).append(run)

    def _best_fit(self, length: int, count: int) -> None:
        """Put ``count`` pieces into the windows with the least room that is enough, or into new ones."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                fit = min(count, self.window // length)  # pieces of this length in a new window
                run = [count // fit, self.window, []]
                for _ in range(fit):
                    run = self._with(run, length)
                count -= run[0] * fit
                self._open(run)
                continue
            room = self.rooms[at]
            run = self.free[room].pop()
            if not self.free[room]:
                self.rooms.pop(at)
            head, rest = self._split(run, min(count, run[0]))
            if rest[0]:
                self._open(rest)
            self._open(self._with(head, length))
            count -= head[0]

    def places(self) -> dict[int, np.ndarray]:
        """By length: rows of (number of the first piece, sequence, offset), ascending."""
        rows: dict[int, list[tuple[int, int, int]]] = {}
        sequence = 0
        for windows, _, pieces in self.runs:
            for length, first, offset in pieces:
                rows.setdefault(length, []).append((first, sequence, offset))
            sequence += windows
        return {length: np.array(sorted(r), dtype=np.int64) for length, r in rows.items()}


def _cut(path: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(f"encoder {path}", lambda: WordEncoder(path))
        end = np.array([end_id], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for rows in text_slices(batches):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, window)):
                    held = ids[4 * start:4 * (start + window)]
                    n = len(held) // 4
                    out.append((part, seen[n], doc_id, piece, start, n, held))
                    seen[n] += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["part", "nth", "doc_id", "piece", "start", "length", "ids"])
    return run


def _placed(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    place = places[int(lengths[rows[0]])]
                    at = np.searchsorted(place[:, 0], numbers[rows], side="right") - 1
                    sequence[rows] = place[at, 1] + numbers[rows] - place[at, 0]
                    offset[rows] = place[at, 2]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")]
            yield pa.RecordBatch.from_arrays([*kept[:3], kept[3].cast(pa.int64()), kept[4], pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
    return run


def pack_whole(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack documents into few windows of at most ``window`` ids, cutting only those that are longer.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    a ``tokenizers`` file that every machine has, by default
    ``word_bpe_49k.json`` in TOKENIZER_DIR. ``end_id`` follows every document;
    null and empty texts give that id alone. Repeated rows are packed each on
    their own. A document longer than a window fills whole windows, and its
    rest is packed like a short one. An empty table gives no rows.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its
    document before it), length, ids (little-endian unsigned 32-bit),
    sequence_id and offset (its place in that sequence, without gaps). The
    pieces are written to the shared checkpoint folder before they are placed.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = scratch_path(spark, "pieces")
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_cut(path, window, end_id), PIECE_SCHEMA).write.parquet(stored)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(stored)

    numbers = scratch_path(spark, "piece-numbers")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
     .select("part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).write.parquet(numbers))
    by_part = spark.read.schema("part bigint, length int, n bigint, first bigint").parquet(numbers)
    counts = by_part.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()  # at most ``window`` rows
    places = spark.sparkContext.broadcast(WindowPlan({r["length"]: r["n"] for r in counts}, window).places())
    firsts = by_part.select("part", "length", "first")
    if sum(r["rows"] for r in counts) <= BROADCAST_ROWS:  # it grows with the number of partitions; beyond this size both sides are shuffled
        firsts = F.broadcast(firsts)
    return (pieces.join(firsts, ["part", "length"]).withColumn("number", F.col("first") + F.col("nth"))
            .select("doc_id", "piece", "start", "length", "ids", "number")
            .mapInArrow(_placed(places), "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
                                         "sequence_id bigint, offset bigint"))
