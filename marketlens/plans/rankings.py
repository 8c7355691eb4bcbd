"""Popularity rankings of items, brands and merchants.

Every ranking counts log rows (repeats included), orders by count
descending and then by key ascending, and numbers the kept rows from 1, so
tied keys get distinct ranks. Counting runs with partial aggregation before
the shuffle; the global top-k never sorts the full count table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import approx, aggregates, filters, joins, ranking


def sale_day_engagements(log: DataFrame, day: str = schemas.SALE_DAY,
                         actions: Iterable[int] = schemas.ENGAGEMENTS) -> DataFrame:
    """Log rows of one day whose action is in the set."""
    return filters.with_actions(filters.on_day(log, day), actions)


def hottest_items(log: DataFrame, day: str = schemas.SALE_DAY,
                  actions: Iterable[int] = schemas.ENGAGEMENTS, k: int = 100) -> DataFrame:
    """The k items with the most actions of the given kinds on the day."""
    counts = aggregates.item_popularity(sale_day_engagements(log, day, actions))
    return ranking.top_k(counts, "item_id", "actions", k)


def hottest_brands(log: DataFrame, day: str = schemas.SALE_DAY,
                   actions: Iterable[int] = schemas.ENGAGEMENTS, k: int = 100) -> DataFrame:
    """The k brands with the most actions of the given kinds on the day."""
    counts = aggregates.count_by(sale_day_engagements(log, day, actions), "brand_id")
    return ranking.top_k(counts, "brand_id", "actions", k)


def user_merchant_counts(rows: DataFrame) -> DataFrame:
    """Rows per (user, non-null merchant): pre-aggregates a heavy user's
    rows before they are joined to profiles."""
    return (rows.where(F.col("seller_id").isNotNull())
            .groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("actions")))


def young_merchant_counts(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                          actions: Iterable[int] = schemas.ENGAGEMENTS,
                          ages: Iterable[int] = schemas.YOUNG_AGES) -> DataFrame:
    """Actions per merchant by users whose profile age is in ``ages``."""
    per_user = user_merchant_counts(sale_day_engagements(log, day, actions))
    cohort = filters.young_users(info, ages)
    return (joins.cohort_actions(per_user, cohort)
            .groupBy("seller_id").agg(F.sum("actions").cast("bigint").alias("actions")))


def popular_merchants_young(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                            actions: Iterable[int] = schemas.ENGAGEMENTS,
                            ages: Iterable[int] = schemas.YOUNG_AGES, k: int = 100) -> DataFrame:
    """The k merchants with the most actions by young users on the day.

    A semi join keeps each log row once however often the profile repeats.
    """
    counts = young_merchant_counts(log, info, day, actions, ages)
    return ranking.top_k(counts, "seller_id", "actions", k)


def young_active_cohort(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                        actions: Iterable[int] = schemas.ENGAGEMENTS,
                        ages: Iterable[int] = schemas.YOUNG_AGES) -> DataFrame:
    """Distinct young users who engaged on the day."""
    active = sale_day_engagements(log, day, actions).select("user_id")
    young = filters.young_users(info, ages).select("user_id")
    return young.intersect(active)


def daily_hottest_items(log: DataFrame, actions: Iterable[int] = schemas.ENGAGEMENTS,
                        k: int = 10) -> DataFrame:
    """The k most engaged items of every day."""
    rows = filters.with_actions(log, actions).where(
        F.col("time_stamp").isNotNull() & F.col("item_id").isNotNull())
    counts = rows.groupBy("time_stamp", "item_id").agg(F.count(F.lit(1)).alias("actions"))
    top = ranking.top_k_per_group(counts, ["time_stamp"], "item_id", "actions", k)
    return top.select("time_stamp", "rank", "item_id", "actions")


def hottest_items_by_action(log: DataFrame, day: str = schemas.SALE_DAY,
                            actions: Iterable[int] = (0, 1, 2, 3), k: int = 100) -> DataFrame:
    """The k most acted-on items of the day, separately per action code."""
    rows = filters.with_actions(filters.on_day(log, day), actions).where(
        F.col("item_id").isNotNull())
    counts = rows.groupBy("action_type", "item_id").agg(F.count(F.lit(1)).alias("actions"))
    top = ranking.top_k_per_group(counts, ["action_type"], "item_id", "actions", k)
    return top.select("action_type", "rank", "item_id", "actions")


def _segment_merchant_counts(log: DataFrame, segments: DataFrame, segment: str,
                             day: str, actions: Iterable[int]) -> DataFrame:
    """Actions per (segment, merchant); ``segments`` maps user_id to one
    segment value per user, identical profile copies collapsed."""
    per_user = user_merchant_counts(sale_day_engagements(log, day, actions))
    return (per_user.join(segments, "user_id", "inner")
            .groupBy(segment, "seller_id")
            .agg(F.sum("actions").cast("bigint").alias("actions")))


def popular_merchants_by_age_band(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                                  actions: Iterable[int] = schemas.ENGAGEMENTS,
                                  k: int = 10) -> DataFrame:
    """The k most engaged merchants of the day within each age band."""
    bands = (info.select("user_id", C.age_band("age_range").alias("band"))
             .where(F.col("band").isNotNull()).dropDuplicates())
    counts = _segment_merchant_counts(log, bands, "band", day, actions)
    top = ranking.top_k_per_group(counts, ["band"], "seller_id", "actions", k)
    return top.select("band", C.age_band_label("band").alias("age_band"),
                      "rank", "seller_id", "actions")


def popular_merchants_by_gender(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                                actions: Iterable[int] = schemas.ENGAGEMENTS,
                                k: int = 10) -> DataFrame:
    """The k most engaged merchants of the day for male and female users."""
    genders = filters.with_gender(info).select("user_id", "gender").dropDuplicates()
    counts = _segment_merchant_counts(log, genders, "gender", day, actions)
    top = ranking.top_k_per_group(counts, ["gender"], "seller_id", "actions", k)
    return top.select("gender", "rank", "seller_id", "actions")


def young_share_by_merchant(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                            actions: Iterable[int] = schemas.ENGAGEMENTS,
                            ages: Iterable[int] = schemas.YOUNG_AGES) -> DataFrame:
    """Each merchant's share of the day's engagement that comes from young users."""
    per_user = user_merchant_counts(sale_day_engagements(log, day, actions))
    young = (filters.young_users(info, ages).select("user_id").distinct()
             .withColumn("young", F.lit(True)))
    flagged = per_user.join(young, "user_id", "left")
    return (flagged.groupBy("seller_id").agg(
                F.sum("actions").cast("bigint").alias("engagements"),
                F.sum(F.when(F.col("young"), F.col("actions")).otherwise(0))
                .cast("bigint").alias("young_engagements"))
            .withColumn("young_share", C.ratio("young_engagements", "engagements")))


HOTTEST_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY actions DESC, item_id) AS INTEGER) AS rank,
       item_id, actions
FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS actions FROM user_log
      WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) AND item_id IS NOT NULL
      GROUP BY item_id)
ORDER BY actions DESC, item_id LIMIT 100
"""

POPULAR_MERCHANTS_YOUNG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY actions DESC, seller_id) AS INTEGER) AS rank,
       seller_id, actions
FROM (SELECT seller_id, CAST(count(*) AS BIGINT) AS actions FROM user_log
      WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) AND seller_id IS NOT NULL
        AND user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))
      GROUP BY seller_id)
ORDER BY actions DESC, seller_id LIMIT 100
"""

HOTTEST_BRANDS_SQL = HOTTEST_ITEMS_SQL.replace("item_id", "brand_id")

YOUNG_ACTIVE_COHORT_SQL = """
SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3)
  AND user_id IN (SELECT user_id FROM user_log
                  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3))
"""

DAILY_HOTTEST_ITEMS_SQL = """
SELECT time_stamp, rank, item_id, actions FROM (
  SELECT time_stamp, item_id, actions,
         CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY actions DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT time_stamp, item_id, CAST(count(*) AS BIGINT) AS actions FROM user_log
        WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL AND item_id IS NOT NULL
        GROUP BY time_stamp, item_id))
WHERE rank <= 10
"""

HOTTEST_ITEMS_BY_ACTION_SQL = """
SELECT action_type, rank, item_id, actions FROM (
  SELECT action_type, item_id, actions,
         CAST(row_number() OVER (PARTITION BY action_type ORDER BY actions DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT action_type, item_id, CAST(count(*) AS BIGINT) AS actions FROM user_log
        WHERE time_stamp = '1111' AND action_type IN (0, 1, 2, 3) AND item_id IS NOT NULL
        GROUP BY action_type, item_id))
WHERE rank <= 100
"""

POPULAR_MERCHANTS_BY_AGE_BAND_SQL = """
WITH bands AS (
  SELECT DISTINCT user_id,
         CASE WHEN age_range BETWEEN 1 AND 6 THEN age_range WHEN age_range IN (7, 8) THEN 7 END AS band
  FROM user_info WHERE age_range BETWEEN 1 AND 8),
counts AS (
  SELECT b.band, l.seller_id, CAST(count(*) AS BIGINT) AS actions
  FROM user_log l JOIN bands b ON l.user_id = b.user_id
  WHERE l.time_stamp = '1111' AND l.action_type IN (1, 2, 3) AND l.seller_id IS NOT NULL
  GROUP BY b.band, l.seller_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY actions DESC, seller_id) AS INTEGER) AS rank
  FROM counts)
SELECT CAST(band AS INTEGER) AS band,
       CASE band WHEN 1 THEN '<18' WHEN 2 THEN '[18, 24]' WHEN 3 THEN '[25, 29]'
                 WHEN 4 THEN '[30, 34]' WHEN 5 THEN '[35, 39]' WHEN 6 THEN '[40, 49]'
                 ELSE '≥50' END AS age_band,
       rank, seller_id, actions
FROM ranked WHERE rank <= 10
"""

POPULAR_MERCHANTS_BY_GENDER_SQL = """
WITH g AS (SELECT DISTINCT user_id, gender FROM user_info WHERE gender IN (0, 1)),
counts AS (
  SELECT g.gender, l.seller_id, CAST(count(*) AS BIGINT) AS actions
  FROM user_log l JOIN g ON l.user_id = g.user_id
  WHERE l.time_stamp = '1111' AND l.action_type IN (1, 2, 3) AND l.seller_id IS NOT NULL
  GROUP BY g.gender, l.seller_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY actions DESC, seller_id) AS INTEGER) AS rank
  FROM counts)
SELECT gender, rank, seller_id, actions FROM ranked WHERE rank <= 10
"""

YOUNG_SHARE_BY_MERCHANT_SQL = """
WITH young AS (SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3))
SELECT seller_id, CAST(count(*) AS BIGINT) AS engagements,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM young)) AS BIGINT) AS young_engagements,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM young)) AS DOUBLE) / count(*) AS young_share
FROM user_log
WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) AND seller_id IS NOT NULL
GROUP BY seller_id
"""


def approx_hottest_items(log: DataFrame, day: str = schemas.SALE_DAY,
                         actions: Iterable[int] = schemas.ENGAGEMENTS, k: int = 100) -> DataFrame:
    """Estimated top-k items of the day in bounded memory per task."""
    rows = sale_day_engagements(log, day, actions).where(F.col("item_id").isNotNull())
    return approx.approx_top_k(rows, "item_id", k)
