"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Every shingle whose hash lies below a threshold is kept, so a fingerprint's
size follows the document's and fingerprints of very unequal documents remain
comparable: whether a shingle is kept never depends on the others. The
fingerprint of joined documents is the union of theirs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.shingles import WordHasher, shingle_sets
from marketlens.llm.workers import per_worker, text_slices

WORDS_PER_SHINGLE = 5
KEPT_BITS = 1  # hashes that begin with so many zero bits are kept: one in two
LONE = "~"  # marks a text with no such hash; its smallest hash follows


def encode(hashes: np.ndarray) -> str:
    """The fingerprint of sorted distinct shingle hashes."""
    kept = hashes[:np.searchsorted(hashes, np.uint64(1) << np.uint64(64 - KEPT_BITS))]
    if len(kept):
        return base64.b64encode((kept >> np.uint64(32 - KEPT_BITS)).astype("<u4").tobytes()).decode()
    return f"{LONE}{int(hashes[0]):016x}" if len(hashes) else ""


def _kept(fingerprint: str) -> np.ndarray:
    if fingerprint.startswith(LONE):
        return np.zeros(0, dtype=np.uint32)
    return np.unique(np.frombuffer(base64.b64decode(fingerprint), dtype="<u4"))


def merge(a: str, b: str) -> str:
    """The fingerprint of both texts' shingles together."""
    kept = np.union1d(_kept(a), _kept(b))
    return base64.b64encode(kept.astype("<u4").tobytes()).decode() if len(kept) else min(a, b) or max(a, b)


def similarity(a: str, b: str) -> float:
    """Estimated share of shingles that two texts have in common (Jaccard), 0 to 1."""
    if a == b:
        return 1.0
    x, y = _kept(a), _kept(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def containment(a: str, b: str) -> float:
    """Estimated share of the first text's shingles that the second has too, 0 to 1."""
    if a == b:
        return 1.0
    x = _kept(a)
    return len(np.intersect1d(x, _kept(b), assume_unique=True)) / max(1, len(x))


def _fingerprinted(columns: Mapping[str, str], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = per_worker("word_hasher", WordHasher)
        for part in text_slices(batches, next(iter(columns))):
            arrays = []
            for name, column in zip(part.schema.names, part.columns):
                if name in columns:
                    texts = [(t or "").encode("utf-8", "surrogatepass") for t in column.to_pylist()]
                    column = pa.array([encode(s) for s in shingle_sets(texts, hasher, width)], pa.string())
                arrays.append(column)
            yield pa.RecordBatch.from_arrays(arrays, [columns.get(n, n) for n in part.schema.names])
    return run


def fingerprint(docs: DataFrame, columns: Mapping[str, str] | None = None, width: int = WORDS_PER_SHINGLE) -> DataFrame:
    """Replaces text columns by their fingerprints.

    ``columns`` maps each text column to its fingerprint's name, by default
    ``text`` to ``fingerprint``. Other columns and the order of rows stay.
    Equal texts have equal fingerprints. A null text, like one without words,
    has an empty fingerprint; a text shorter than ``width`` words has one
    shingle, all its words.
    """
    columns = dict(columns or {"text": "fingerprint"})
    schema = T.StructType([T.StructField(columns[f.name], T.StringType()) if f.name in columns else f for f in docs.schema])
    return docs.mapInArrow(_fingerprinted(columns, width), schema)
