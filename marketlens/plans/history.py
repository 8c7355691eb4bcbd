"""What was known at a point in time: features before a purchase, and how long buyers take to return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import joins
from marketlens.plans.features import labelled_pairs


def activity_before_first_purchase(log: DataFrame) -> DataFrame:
    """Each pair's first purchase day and its activity on earlier days.

    The first purchase is found within the grouping that the counts need
    anyway, so the log is shuffled once. Counts are null if no row is earlier.
    """
    day, action = F.col("time_stamp"), F.col("action_type")
    pair = Window.partitionBy("user_id", "seller_id")
    rows = log.withColumn("first_buy", F.min(F.when(action == schemas.BUY, day)).over(pair))
    early = F.coalesce(day < F.col("first_buy"), F.lit(False))

    def distinct(c: str) -> Column:
        """Distinct values on earlier days, null being one more."""
        return F.size(F.collect_set(F.when(early, F.col(c)))) + F.max(early & F.col(c).isNull()).cast("int")

    counts = {"total_logs": F.count_if(early), "browse_items": distinct("item_id"), "browse_categories": distinct("cat_id"),
              "browse_days": distinct("time_stamp"),
              **{name: F.count_if(early & (action == code)) for code, name in enumerate(schemas.ACTION_COLUMNS)}}
    found = rows.groupBy("user_id", "seller_id").agg(F.max("first_buy").alias("first_buy"), *[n.alias(c) for c, n in counts.items()])
    return found.select("user_id", F.col("seller_id").alias("merchant_id"), "first_buy",
                        *[F.when(F.col("total_logs") > 0, F.col(c)).cast("bigint").alias(c) for c in counts])


def features_before_first_purchase(train: DataFrame, test: DataFrame, info: DataFrame, log: DataFrame) -> DataFrame:
    """Every pair's features as they stood before its first purchase.

    A model trained on them cannot learn from what a buyer did on the purchase
    day or later. Rows without a day never count; pairs without a purchase or
    without earlier activity have null counts. Conflicting profiles are an error.
    """
    pairs = labelled_pairs(train, test)
    keys = pairs.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    stats = activity_before_first_purchase(log.join(keys, ["user_id", "seller_id"], "left_semi"))
    out = joins.attach_profile(joins.attach_activity(pairs, stats), joins.one_profile_per_user(info))
    return out.select("split", "user_id", "merchant_id", "label", "first_buy", *schemas.FEATURES)


def day_number(day: Column) -> Column:
    """Days since an arbitrary one of a four-digit month-day text; null if a 365-day year has no such day."""
    return F.when(day.rlike("^[0-9]{4}$"), F.unix_date(F.try_to_date(F.concat(F.lit("2001"), day), "yyyyMMdd")))


def time_to_return(log: DataFrame) -> DataFrame:
    """Per merchant, the share of first-time buyers who have not bought again, by days since their first purchase.

    Buyers whose history ends before they return count as long as they are
    seen (the product-limit estimate), so late first-time buyers do not make a
    merchant look worse. Purchases are combined per user and merchant, then counted
    per merchant and time, so no task holds a merchant's buyers.
    """
    dated = log.select("user_id", "seller_id", "action_type", day_number(F.col("time_stamp")).alias("day")).where("day is not null")
    pairs = (dated.where((F.col("action_type") == schemas.BUY) & F.col("seller_id").isNotNull())
             .groupBy("user_id", "seller_id").agg(F.sort_array(F.collect_set("day")).alias("days")))
    pairs = joins.attach_scalar(pairs, dated.agg(F.max("day").alias("end")))
    again = F.size("days") > 1
    times = pairs.select("seller_id", again.alias("again"),
                         (F.when(again, F.get("days", F.lit(1))).otherwise(F.col("end")) - F.get("days", F.lit(0))).alias("days"))
    # From here on a merchant has at most one row for each day of the year.
    counts = times.groupBy("seller_id", "days").agg(F.count("*").alias("pairs"), F.count_if("again").alias("returned"))
    merchants = counts.groupBy("seller_id").agg(F.min("days").alias("least"))
    counts = counts.unionByName(merchants.where("least > 0").select(
        "seller_id", F.lit(0).alias("days"), F.lit(0).cast("bigint").alias("pairs"), F.lit(0).cast("bigint").alias("returned")))
    later = Window.partitionBy("seller_id").orderBy(F.desc("days"))
    so_far = Window.partitionBy("seller_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("at_risk", F.sum("pairs").over(later)).where("returned > 0 or days = 0")
            .select("seller_id", "days", "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("not_returned")))


# DuckDB statements of the same results, used to test the Spark plans.
FEATURES_BEFORE_FIRST_PURCHASE_SQL = """
WITH pairs AS (
  SELECT 'train' AS split, user_id, merchant_id, CAST(label AS INTEGER) AS label FROM train_pairs
  UNION ALL SELECT 'test', user_id, merchant_id, NULL FROM test_pairs),
firsts AS (SELECT user_id, seller_id, min(time_stamp) AS first_buy FROM user_log WHERE action_type = 2 GROUP BY ALL),
early AS (SELECT l.* FROM user_log l JOIN firsts f ON l.user_id = f.user_id AND l.seller_id = f.seller_id
          AND l.time_stamp < f.first_buy),
stats AS (
  SELECT user_id, seller_id, count(*) AS total_logs,
    count(DISTINCT item_id) + CAST(bool_or(item_id IS NULL) AS INTEGER) AS browse_items,
    count(DISTINCT cat_id) + CAST(bool_or(cat_id IS NULL) AS INTEGER) AS browse_categories,
    count(DISTINCT time_stamp) AS browse_days, count(*) FILTER (action_type = 0) AS click,
    count(*) FILTER (action_type = 1) AS shopping_cart, count(*) FILTER (action_type = 2) AS buy,
    count(*) FILTER (action_type = 3) AS favourite
  FROM early GROUP BY ALL)
SELECT split, p.user_id, merchant_id, label, first_buy, age_range, gender, s.* EXCLUDE (user_id, seller_id)
FROM pairs p LEFT JOIN firsts f ON f.user_id = p.user_id AND f.seller_id = merchant_id
LEFT JOIN stats s ON s.user_id = p.user_id AND s.seller_id = merchant_id
LEFT JOIN (SELECT DISTINCT user_id, age_range, gender FROM user_info) i ON i.user_id = p.user_id
"""

TIME_TO_RETURN_SQL = """
WITH dated AS (SELECT *, date_diff('day', DATE '2001-01-01', CAST(try_strptime('2001' || time_stamp, '%Y%m%d') AS DATE)) AS day
               FROM user_log WHERE regexp_full_match(time_stamp, '[0-9]{4}')),
buys AS (SELECT DISTINCT user_id, seller_id, day FROM dated WHERE action_type = 2 AND seller_id IS NOT NULL AND day IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, seller_id ORDER BY day) AS nth FROM buys),
pairs AS (SELECT a.seller_id, b.day IS NOT NULL AS again, coalesce(b.day, (SELECT max(day) FROM dated)) - a.day AS days
          FROM ranked a LEFT JOIN ranked b ON a.user_id = b.user_id AND a.seller_id = b.seller_id AND b.nth = 2 WHERE a.nth = 1),
steps AS (SELECT DISTINCT seller_id, days FROM pairs WHERE again UNION SELECT DISTINCT seller_id, 0 FROM pairs),
counts AS (SELECT s.seller_id, s.days, count(*) AS at_risk, count(*) FILTER (p.again AND p.days = s.days) AS returned
           FROM steps s JOIN pairs p ON p.seller_id = s.seller_id AND p.days >= s.days GROUP BY ALL)
SELECT seller_id, CAST(days AS INTEGER), at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY seller_id ORDER BY days ROWS UNBOUNDED PRECEDING) AS not_returned
FROM counts
"""
