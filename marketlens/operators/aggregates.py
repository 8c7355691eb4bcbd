"""Counting aggregates over the activity log.

All counts are exact. Plain counts use partial (map-side) aggregation, so a
hot key such as the largest merchant is pre-combined inside each task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.columns import age_band, share_pct


def count_by(log: DataFrame, key: str, n: str = "actions") -> DataFrame:
    """Rows per non-null key, repeats included."""
    return (log.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(n)))


def item_popularity(log: DataFrame) -> DataFrame:
    """Actions per item: rows, not distinct users."""
    return count_by(log, "item_id")


def distinct_with_null(c: str) -> Column:
    """Distinct values of a column where null counts as one more value.

    Collects the group's set of values, which one user's history bounds, so
    several such counts need no copies of the rows and no further shuffle.
    """
    return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")


def action_count(code: int) -> Column:
    """Rows whose action code equals ``code``; null or other codes give 0."""
    return F.count_if(F.col("action_type") == code)


def pair_activity_aggs() -> list[Column]:
    """The eight activity features of a user-merchant pair, in order."""
    return [
        F.count(F.lit(1)).alias("total_logs"),
        distinct_with_null("item_id").alias("browse_items"),
        distinct_with_null("cat_id").alias("browse_categories"),
        distinct_with_null("time_stamp").alias("browse_days"),
        *[action_count(code).alias(name)
          for code, name in enumerate(schemas.ACTION_COLUMNS)],
    ]


def pair_activity(log: DataFrame, keys: Sequence[str] = ("user_id", "seller_id")) -> DataFrame:
    """Activity features per (user, merchant) over all days and actions."""
    return log.groupBy(*keys).agg(*pair_activity_aggs())


def segment_counts(profiles: DataFrame, by: str, segments: DataFrame) -> DataFrame:
    """Distinct users per segment, with 0 for a segment that has none.

    ``segments`` lists every segment (one row each, with column ``by``).
    """
    counts = profiles.groupBy(by).agg(F.count_distinct("user_id").alias("buyers"))
    return (segments.join(counts, by, "left")
            .withColumn("buyers", F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint")))


def share_of_total(counts: DataFrame, n: str = "buyers", by: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``: 100 × n ÷ the total of n (within ``by``), rounded half up
    to two decimals; null when the total is 0. For short segment lists."""
    return counts.withColumn("pct", share_pct(n, F.sum(n).over(Window.partitionBy(*by))))


def age_band_counts(profiles: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct users per age band (codes 7 and 8 share the oldest band);
    empty bands give 0. ``segments`` lists the bands."""
    banded = profiles.select("user_id", age_band("age_range").alias("band")).where(
        F.col("band").isNotNull())
    return segment_counts(banded, "band", segments)

