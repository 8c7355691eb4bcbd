"""Streaming sources and the versioned result folders that streams publish to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.session import path_exists, remove_own_output

VERSION_PREFIX = "batch="


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files in arrival order, with its declared schema.

    ``{folder}/{name}.parquet`` may be a folder of part files (new files are
    picked up as they arrive) or a single file inside ``folder``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions under ``root`` (those with _SUCCESS)."""
    if not path_exists(spark, root):
        return []
    fs, jpath = _fs(spark, root)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    versions = [v for v in committed_versions(spark, root) if v < batch_id]
    return versions[-1] if versions else None


# Versions written by this process, per output folder.
_WRITTEN: dict[str, set[int]] = {}


def write_version(df: DataFrame, root: str, batch_id: int, keep_history: bool = False) -> None:
    """Write one batch's output; a replayed batch overwrites the same folder.

    Unless ``keep_history``, versions that this process wrote earlier are
    removed once the new one is committed, except the one just before it,
    which a replay of this batch would merge onto.
    """
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
    mine = _WRITTEN.setdefault(root, set())
    mine.add(batch_id)
    if keep_history:
        return
    older = sorted(v for v in mine if v < batch_id)
    for v in older[:-1]:
        remove_own_output(df.sparkSession, version_path(root, v))
        mine.discard(v)


def remove_written_before(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove versions below ``batch_id`` that this process wrote under ``root``."""
    mine = _WRITTEN.get(root, set())
    for v in sorted(x for x in mine if x < batch_id):
        remove_own_output(spark, version_path(root, v))
        mine.discard(v)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The most recent complete version published under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(version_path(root, versions[-1]))


def publisher(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that publishes each batch's (transformed)
    result as a new version."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(transform(batch) if transform else batch, root, batch_id)
    return publish


def run_available(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a stream and wait until it has processed all data available now."""
    query = query_start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
