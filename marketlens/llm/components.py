"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Each node's smallest reachable node.

    ``edges`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node`` and ``component`` for every node
    with a link to another. Alternates two rewrites that keep the graph's
    components: every larger neighbour is linked to a node's smallest
    neighbour, then every smaller one is. Both are joins on node ids with
    counted or combined sides, so no neighbourhood is gathered in one place,
    and the number of rounds grows with the logarithm of the longest path.
    Every round is written to the shared folder, so a lost executor costs one
    round at most.
    """
    now = _saved(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                 .distinct(), "links")
    before, seen = None, _checksum(now)
    while seen != before and seen[0]:
        both = now.union(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = (both.where("to > node").join(lowest, "node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        large = _saved(large, "links")
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(lowest, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .union(lowest.select("node", "low")).distinct())
        now = _saved(small, "links")
        before, seen = seen, _checksum(now)
    return now.select("node", F.col("to").alias("component")).union(
        now.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
