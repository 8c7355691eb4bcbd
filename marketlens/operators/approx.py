"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged per
task). Heavy hitters use ``approx_top_k``, a frequent-items sketch that keeps
a fixed number of counters however many distinct keys there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import top_k

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Keys that the frequent-items sketch tracks, and how many of them it returns.
TRACKED_KEYS = 10_000
SKETCH_RESULTS = 1000


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, out: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values of ``col`` per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of a column: one (quantile, value) row each."""
    est = df.agg(F.percentile_approx(col, list(quantiles), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", col)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col(col))


def approx_top_k(df: DataFrame, key: str, k: int = 100, tracked: int = TRACKED_KEYS,
                 out: str = "actions_estimate") -> DataFrame:
    """Estimated top-k keys by row count, ranked by estimate then key.

    Every candidate that the sketch tracks takes part in the ranking, so ties
    at the k-th place go to the smaller key. Null keys are not counted.
    """
    found = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {SKETCH_RESULTS}, {tracked})").alias("top"))
    counts = found.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias(out))
    return top_k(counts, key, out, k)
