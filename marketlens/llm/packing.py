"""Packs tokenised documents into training windows of fixed length.

The online sum-of-squares rule places each document: of all fill levels that
leave room for it, it goes to the one that keeps the sum of squared counts of
partly filled windows smallest. That keeps the levels varied, so that a window
with a fitting gap is nearly always open, and most documents stay in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_ids import WordEncoder
from marketlens.llm.workers import per_worker, text_slices

WINDOW = 2048
END_ID = 1
# Windows that may be open at once in a task; beyond it the emptiest are cut up to fill the fullest.
OPEN_WINDOWS = 4096

PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class WindowPacker:
    """Collects pieces (doc_id, start, packed ids, doc_tokens) into windows of ``size`` ids."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.count = np.zeros(size + 1, dtype=np.int64)  # open windows by fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.full: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, size = len(ids) // 4, self.size
        whole = n - n % size
        for start in range(0, whole, size):
            self._close([(doc_id, start, ids[4 * start:4 * (start + size)], n)])
        if n > whole:
            self._place((doc_id, whole, ids[4 * whole:], n))

    def _place(self, piece: tuple) -> None:
        n, size, count = len(piece[2]) // 4, self.size, self.count
        # Change of the sum of squares, halved, when a window moves from level h to h + n.
        change = count[n:] - count[:size + 1 - n] + 1.0
        change[1:][count[1:size + 1 - n] == 0] = np.inf
        change[0] -= 0.5  # a new window leaves no level
        if size - n and count[size - n]:
            change[-1] -= 0.5  # a full window joins none
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # ties go to the fullest
        window = [piece]
        if level:
            window = self.open[level].pop()
            window.append(piece)
            count[level] -= 1
        self._keep(window, level + n)
        if count.sum() > OPEN_WINDOWS:
            self._merge()

    def _keep(self, window: list[tuple], level: int) -> None:
        if level == self.size:
            self._close(window)
        else:
            self.open.setdefault(level, []).append(window)
            self.count[level] += 1

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in window:
            self.full.append((doc_id, start, len(ids) // 4, ids, n, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def _merge(self) -> None:
        """Fill the fullest open windows with cuts from the emptiest, until one is left."""
        windows = [(level, w) for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open, self.count[:] = {}, 0
        first, last = 0, len(windows) - 1
        while first < last:
            level, window = windows[first]
            spare = windows[last][1]
            while level < self.size and spare:
                doc_id, start, ids, n = spare.pop()
                keep = max(0, len(ids) - 4 * (self.size - level))
                window.append((doc_id, start + keep // 4, ids[keep:], n))
                level += (len(ids) - keep) // 4
                if keep:
                    spare.append((doc_id, start, ids[:keep], n))
            if level == self.size:
                self._close(window)
                first += 1
            else:
                windows[first] = (level, window)
            if not spare:
                last -= 1
        if first == last:
            self._keep(windows[first][1], sum(len(p[2]) // 4 for p in windows[first][1]))

    def finish(self) -> None:
        """Close all windows: full ones, then at most one of each smaller power of two."""
        self._merge()
        rest = [p for level in self.open.values() for window in level for p in window]
        self.open, self.count[:] = {}, 0
        left = sum(len(p[2]) // 4 for p in rest)
        while left:
            room, window = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, ids, n = rest.pop(0)
                window.append((doc_id, start, ids[:4 * room], n))
                if len(ids) > 4 * room:
                    rest.insert(0, (doc_id, start + room, ids[4 * room:], n))
                room -= len(window[-1][2]) // 4
            self._close(window)

    def take(self) -> pa.RecordBatch:
        rows, self.full = self.full, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_SCHEMA)] if rows else
                                          [pa.array([], f.type) for f in PIECE_SCHEMA], schema=PIECE_SCHEMA)


def _packed(path: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(f"encoder {path}", lambda: WordEncoder(path))
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = WindowPacker(window, TaskContext.get().partitionId() << 33)
        for part in text_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                packer.add(doc_id, encoder.encode(text or "") + end)
            yield packer.take()
        packer.finish()
        yield packer.take()
    return run


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and put the pieces into windows of ``window`` ids.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    a ``tokenizers`` file that every machine has, by default
    ``word_bpe_49k.json`` in TOKENIZER_DIR; ``window`` is a power of two.
    ``end_id`` follows every document; null texts count as empty, so they
    give that id alone. Repeated rows are packed each on their own.

    Returns one row per piece: doc_id, start (its place in the document),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (its place in the window). Offsets have no gaps. Documents longer
    than a window fill whole windows first. Every partition is packed by
    itself; all its windows are full, but for at most one of each smaller
    power of two, so no padding is needed where such lengths are allowed.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_packed(path, window, end_id), schema)
