"""Distinct buyers in any range of days, from one small stored summary a day.

A day's summary is a sketch of its buyers of at most a few kilobytes, however
many they are. Sketches of several days merge into that of their common set of
buyers, so a range is answered without the log and without counting a user twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import filters, joins

# 2^12 registers: a standard error of about 1.6 % for large counts.
SKETCH_BITS = 12
SUMMARY_SCHEMA = "day string, buyers binary"


def add_days(log: DataFrame, store: str) -> None:
    """Summarise the days of ``log`` and add them to the store; what it holds already stays as it is.

    A day may come in several deliveries, and a delivery may be added again:
    merging summaries counts each buyer once.
    """
    (filters.purchases(log).where("time_stamp is not null").groupBy(F.col("time_stamp").alias("day"))
     .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("buyers")).coalesce(1).write.mode("append").parquet(store))


def read_days(spark: SparkSession, store: str) -> DataFrame:
    """One summary for each day."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(store).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))


def buyers_by_range(days: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every range of days: first_day, last_day, buyers.

    For each first day, one pass over the later ones adds a summary a time. A
    year has at most 366 days, so there are at most 67,161 ranges.
    """
    firsts = joins.attach_scalar(days, days.agg(F.collect_set("day").alias("all_days")))
    ranges = firsts.select(F.explode(F.filter("all_days", lambda d: d <= F.col("day"))).alias("first_day"),
                           F.col("day").alias("last_day"), "buyers")
    up_to = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("buyers").over(up_to)).alias("buyers"))
