"""Activity profiles of users, merchants, pairs, categories and days.

Per-entity distinct counts that mix several dimensions are computed in two
levels where possible — first per (entity, user), then per entity — so a hot
merchant is spread over its users before the final shuffle, and the first
level pre-aggregates inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import approx, aggregates, filters
from marketlens.operators.joins import attach_scalar


def user_merchant_activity(log: DataFrame) -> DataFrame:
    """The eight activity features of every (user, merchant) in the log."""
    return aggregates.pair_activity(log.where(F.col("seller_id").isNotNull()))


def user_activity_profile(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Each user's whole history: reach, action mix and first and last day.

    Distinct values are counted as sets, which one user's history bounds, so no row is copied.
    """
    a = F.col("action_type")

    def distinct(c: str) -> Column:
        return F.size(F.collect_set(c)).cast("bigint")

    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct("seller_id").alias("merchants"),
        distinct("item_id").alias("items"),
        distinct("time_stamp").alias("active_days"),
        F.count_if(a == schemas.CLICK).alias("click"),
        F.count_if(a == schemas.CART).alias("carts"),
        F.count_if(a == schemas.BUY).alias("buys"),
        F.count_if(a == schemas.FAVOURITE).alias("favourites"),
        F.min("time_stamp").alias("first_day"),
        F.max("time_stamp").alias("last_day"),
        F.count_if((F.col("time_stamp") == day) & (a == schemas.BUY)).alias("sale_day_buys"),
    )


def merchant_activity_profile(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Each merchant's audience, catalogue reach and buyers, overall and on the day.

    Rows are combined per merchant and user first. The items that a user
    looked at are then opened again to count the merchant's distinct ones; the
    user's other figures count at the first of them only.
    """
    rows = log.where(F.col("seller_id").isNotNull())
    buy = F.col("action_type") == schemas.BUY
    sale = F.col("time_stamp") == day
    per_user = rows.groupBy("seller_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(buy).alias("bought"),
        F.size(F.collect_set(F.when(buy, F.col("time_stamp")))).alias("buy_days"),
        F.count_if(sale).alias("sale_rows"),
        F.max(buy & sale).alias("sale_bought"),
        F.collect_set("item_id").alias("items"),
    )
    opened = per_user.select("*", F.posexplode_outer("items").alias("at", "item_id"))
    once = F.coalesce(F.col("at"), F.lit(0)) == 0
    return opened.groupBy("seller_id").agg(
        F.sum(F.when(once, F.col("rows"))).alias("rows"),
        F.count_if(once).alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(once & F.col("bought")).alias("buyers"),
        F.count_if(once & (F.col("buy_days") >= 2)).alias("multi_day_buyers"),
        F.sum(F.when(once, F.col("sale_rows"))).alias("sale_day_rows"),
        F.count_if(once & F.col("sale_bought")).alias("sale_day_buyers"),
    )


def merchant_action_funnel(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Distinct sale-day visitors per merchant and how many did each action."""
    rows = filters.on_day(log, day).where(F.col("seller_id").isNotNull())
    a = F.col("action_type")
    per_user = rows.groupBy("seller_id", "user_id").agg(
        *[F.max(a == code).alias(f"did{code}") for code in range(4)])
    names = ["clickers", "carters", "buyers", "savers"]
    return (per_user.groupBy("seller_id").agg(
                F.count(F.lit(1)).alias("visitors"),
                *[F.count_if(F.col(f"did{code}")).alias(name) for code, name in enumerate(names)])
            .withColumn("buy_rate", C.ratio("buyers", "visitors")))


def daily_action_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct users per (day, action); nulls form their own groups."""
    return log.groupBy("time_stamp", "action_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"))


def sale_day_category_summary(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Per category on the day: engagements, buys, distinct buyers and items."""
    rows = filters.on_day(log, day).where(F.col("cat_id").isNotNull())
    a = F.col("action_type")
    return rows.groupBy("cat_id").agg(
        F.count_if(a.isin(*schemas.ENGAGEMENTS)).alias("engagements"),
        F.count_if(a == schemas.BUY).alias("buys"),
        F.count_distinct(F.when(a == schemas.BUY, F.col("user_id"))).alias("buyers"),
        F.count_distinct("item_id").alias("items"),
    )


def sale_day_item_lift(log: DataFrame, day: str = schemas.SALE_DAY,
                       actions=schemas.ENGAGEMENTS) -> DataFrame:
    """Each item's engagement on the day against its mean on the other days."""
    other_days = (log.where(F.col("time_stamp").isNotNull() & (F.col("time_stamp") != day))
                  .agg(F.count_distinct("time_stamp").alias("other_days")))
    eng = filters.with_actions(log, actions).where(
        F.col("item_id").isNotNull() & F.col("time_stamp").isNotNull())
    sale = F.col("time_stamp") == day
    per_item = (eng.groupBy("item_id")
                .agg(F.count_if(sale).alias("sale_actions"),
                     F.count_if(~sale).alias("other_actions"))
                .where(F.col("sale_actions") > 0))
    out = attach_scalar(per_item, other_days)
    mean = C.ratio("other_actions", "other_days")
    return out.select(
        "item_id", "sale_actions", "other_actions",
        mean.alias("daily_mean"),
        F.when(mean > 0, F.col("sale_actions") / mean).alias("lift"))


USER_MERCHANT_ACTIVITY_SQL = """
SELECT user_id, seller_id, CAST(count(*) AS BIGINT) AS total_logs,
  CAST(count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_items,
  CAST(count(DISTINCT cat_id) + max(CASE WHEN cat_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_categories,
  CAST(count(DISTINCT time_stamp) + max(CASE WHEN time_stamp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_days,
  CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
  CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS shopping_cart,
  CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS buy,
  CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourite
FROM user_log WHERE seller_id IS NOT NULL GROUP BY user_id, seller_id
"""

USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT seller_id) AS BIGINT) AS merchants,
  CAST(count(DISTINCT item_id) AS BIGINT) AS items,
  CAST(count(DISTINCT time_stamp) AS BIGINT) AS active_days,
  CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
  CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS buys,
  CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourites,
  min(time_stamp) AS first_day, max(time_stamp) AS last_day,
  CAST(count(*) FILTER (WHERE time_stamp = '1111' AND action_type = 2) AS BIGINT) AS sale_day_buys
FROM user_log GROUP BY user_id
"""

MERCHANT_ACTIVITY_PROFILE_SQL = """
WITH per_user AS (
  SELECT seller_id, user_id, count(DISTINCT time_stamp) FILTER (WHERE action_type = 2) AS buy_days
  FROM user_log WHERE seller_id IS NOT NULL GROUP BY 1, 2)
SELECT l.seller_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT l.user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT l.item_id) AS BIGINT) AS items,
  CAST(count(DISTINCT l.user_id) FILTER (WHERE l.action_type = 2) AS BIGINT) AS buyers,
  CAST((SELECT count(*) FROM per_user p WHERE p.seller_id = l.seller_id AND p.buy_days >= 2) AS BIGINT) AS multi_day_buyers,
  CAST(count(*) FILTER (WHERE l.time_stamp = '1111') AS BIGINT) AS sale_day_rows,
  CAST(count(DISTINCT l.user_id) FILTER (WHERE l.action_type = 2 AND l.time_stamp = '1111') AS BIGINT) AS sale_day_buyers
FROM user_log l WHERE l.seller_id IS NOT NULL GROUP BY l.seller_id
"""

MERCHANT_ACTION_FUNNEL_SQL = """
SELECT seller_id, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 0) AS BIGINT) AS clickers,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 1) AS BIGINT) AS carters,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS savers,
  count(DISTINCT user_id) FILTER (WHERE action_type = 2) / count(DISTINCT user_id) AS buy_rate
FROM user_log WHERE time_stamp = '1111' AND seller_id IS NOT NULL GROUP BY seller_id
"""

DAILY_ACTION_COUNTS_SQL = """
SELECT time_stamp, action_type, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_log GROUP BY time_stamp, action_type
"""

SALE_DAY_CATEGORY_SUMMARY_SQL = """
SELECT cat_id,
  CAST(count(*) FILTER (WHERE action_type IN (1, 2, 3)) AS BIGINT) AS engagements,
  CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS buys,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
  CAST(count(DISTINCT item_id) AS BIGINT) AS items
FROM user_log WHERE time_stamp = '1111' AND cat_id IS NOT NULL GROUP BY cat_id
"""

SALE_DAY_ITEM_LIFT_SQL = """
WITH od AS (SELECT count(DISTINCT time_stamp) AS other_days FROM user_log
            WHERE time_stamp IS NOT NULL AND time_stamp <> '1111'),
per_item AS (
  SELECT item_id,
    CAST(count(*) FILTER (WHERE time_stamp = '1111') AS BIGINT) AS sale_actions,
    CAST(count(*) FILTER (WHERE time_stamp <> '1111') AS BIGINT) AS other_actions
  FROM user_log WHERE action_type IN (1, 2, 3) AND item_id IS NOT NULL AND time_stamp IS NOT NULL
  GROUP BY item_id)
SELECT item_id, sale_actions, other_actions,
  CASE WHEN other_days > 0 THEN other_actions / other_days END AS daily_mean,
  CASE WHEN other_days > 0 AND other_actions > 0 THEN sale_actions / (other_actions / other_days) END AS lift
FROM per_item, od WHERE sale_actions > 0
"""


def approx_distinct_buyers_by_merchant(log: DataFrame) -> DataFrame:
    """Estimated distinct buyers per merchant over the whole log (HyperLogLog++)."""
    buys = filters.purchases(log).where(F.col("seller_id").isNotNull())
    return approx.approx_distinct(buys, ["seller_id"], "user_id", "buyers_estimate")


def approx_pair_activity_quantiles(log: DataFrame,
                                   quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Estimated quantiles of rows per (user, merchant) pair."""
    pairs = (log.where(F.col("seller_id").isNotNull())
             .groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("total_logs")))
    return approx.approx_quantiles(pairs, "total_logs", quantiles)


def merchant_daily_engagement(log: DataFrame, actions=schemas.ENGAGEMENTS) -> DataFrame:
    """Per merchant and day: engagement rows, distinct visitors and distinct buyers.

    Shows each merchant's sale-day peak against its ordinary days. Computed
    in two levels (per merchant, day and user, then per merchant and day),
    so the hot merchant is spread over its users before the final shuffle.
    """
    rows = log.where(F.col("seller_id").isNotNull() & F.col("time_stamp").isNotNull())
    a = F.col("action_type")
    per_user = rows.groupBy("seller_id", "time_stamp", "user_id").agg(
        F.count_if(a.isin(*actions)).alias("engagements"),
        F.max(a == schemas.BUY).alias("bought"))
    return per_user.groupBy("seller_id", "time_stamp").agg(
        F.sum("engagements").cast("bigint").alias("engagements"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("bought")).alias("buyers"))


def category_conversion(log: DataFrame) -> DataFrame:
    """Per category over the whole log: distinct visitors, distinct buyers and
    the share of visitors who bought."""
    rows = log.where(F.col("cat_id").isNotNull())
    per_user = rows.groupBy("cat_id", "user_id").agg(
        F.max(F.col("action_type") == schemas.BUY).alias("bought"))
    return (per_user.groupBy("cat_id").agg(F.count(F.lit(1)).alias("visitors"),
                                           F.count_if(F.col("bought")).alias("buyers"))
            .withColumn("conversion", C.ratio("buyers", "visitors")))


MERCHANT_DAILY_ENGAGEMENT_SQL = """
SELECT seller_id, time_stamp,
  CAST(count(*) FILTER (WHERE action_type IN (1, 2, 3)) AS BIGINT) AS engagements,
  CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers
FROM user_log WHERE seller_id IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY seller_id, time_stamp
"""

CATEGORY_CONVERSION_SQL = """
SELECT cat_id, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
  count(DISTINCT user_id) FILTER (WHERE action_type = 2) / count(DISTINCT user_id) AS conversion
FROM user_log WHERE cat_id IS NOT NULL GROUP BY cat_id
"""
