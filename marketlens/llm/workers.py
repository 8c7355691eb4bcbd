"""Small helpers for code that runs inside Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa

# Rows of one slice handed to vectorised code, by bytes of text.
SLICE_BYTES = 4 << 20


def per_worker(key: str, make: Callable):
    """A value made once in each worker process and kept until another one is asked for.

    Functions are shipped by value, so their module's globals last only for
    one task; a module object in ``sys.modules`` lasts as long as the worker.
    Workers outlive a job's stages, so the values of earlier stages go.
    """
    kept = sys.modules.setdefault("marketlens_worker_values", types.ModuleType("marketlens_worker_values"))
    if getattr(kept, "key", None) != key:
        kept.value = None
        kept.key, kept.value = key, make()
    return kept.value


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text.

    Vectorised steps need several times the text's size in memory; a single
    longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = batch.column(batch.schema.get_field_index(column))
        lengths = pa.compute.fill_null(pa.compute.binary_length(sizes), 0).to_pylist()
        first, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > limit:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += n
        if first < batch.num_rows:
            yield batch.slice(first)
        del batch, sizes
        pa.default_memory_pool().release_unused()
