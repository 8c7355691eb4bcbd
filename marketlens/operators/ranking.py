"""Sorting, top-k and ranking.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own k best rows, so no
full sort or shuffle of the counts happens. Ranks are numbered afterwards
over those k rows only. A per-group top-k uses ``row_number`` over a window
partitioned by the group; Spark inserts a partial group limit before the
shuffle, so each task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def by_popularity(counts: DataFrame, key: str, n: str = "actions") -> DataFrame:
    """Sort by count descending, then key ascending (a total order)."""
    return counts.orderBy(F.col(n).desc(), F.col(key).asc())


def top_k(counts: DataFrame, key: str, n: str = "actions", k: int = 100) -> DataFrame:
    """The first k rows by count descending, key ascending, ranked 1..k.

    Ties are cut by the key, so tied rows get distinct ranks.
    """
    top = by_popularity(counts, key, n).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, n)


def top_k_per_group(counts: DataFrame, groups: Sequence[str], key: str,
                    n: str = "actions", k: int = 10) -> DataFrame:
    """Top k rows by count descending, key ascending, within each group."""
    w = Window.partitionBy(*groups).orderBy(F.col(n).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))

