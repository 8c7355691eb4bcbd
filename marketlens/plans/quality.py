"""Data checks on the log, profiles and pair tables before modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.columns import literal_rows
from marketlens.operators.joins import attach_scalar

ID_COLUMNS = ["user_id", "item_id", "cat_id", "seller_id", "brand_id"]

# Days per month of a non-leap year, January first.
DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def valid_month_day(text: Column) -> Column:
    """True when text is four digits forming a real month and day (non-leap year)."""
    month = F.substring(text, 1, 2).try_cast("int")
    day = F.substring(text, 3, 2).try_cast("int")
    last = F.element_at(F.array(*[F.lit(d) for d in DAYS_IN_MONTH]),
                        F.when(month.between(1, 12), month).otherwise(F.lit(1)))
    return F.coalesce(text.rlike(r"^[0-9]{4}\z") & month.between(1, 12) & (day >= 1) & (day <= last), F.lit(False))


def _domain_ok(name: str) -> Column:
    c = F.col(name)
    if name in ID_COLUMNS:
        return c > 0
    if name == "action_type":
        return c.between(0, 3)
    return valid_month_day(c)


def log_column_profile(log: DataFrame) -> DataFrame:
    """Per log column: rows, nulls, distinct non-null values and out-of-domain values.

    All columns are stacked into (position, number, text) rows and counted per
    value in one pass; the day is the only text. What follows works on distinct
    values.
    """
    def cell(position: int, name: str) -> Column:
        is_text = name == "time_stamp"
        return F.struct(F.lit(position).alias("position"),
                        (F.lit(None) if is_text else F.col(name)).cast("bigint").alias("number"),
                        (F.col(name) if is_text else F.lit(None)).cast("string").alias("text"),
                        F.coalesce(~_domain_ok(name), F.lit(False)).alias("bad"))

    cells = log.select(F.inline(F.array(*[cell(i, name) for i, name in enumerate(schemas.LOG_COLUMNS)])))
    values = cells.groupBy("position", "number", "text").agg(F.count("*").alias("n"), F.max("bad").alias("bad"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = values.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count_if(known).alias("distinct_values"),
        F.sum(F.when(known & F.col("bad"), F.col("n")).otherwise(0)).alias("invalid"))
    columns = literal_rows(log.sparkSession, ["position", "column_name"], list(enumerate(schemas.LOG_COLUMNS)))
    return (columns.join(counts, "position", "left").fillna(0).orderBy("position").drop("position"))


def log_repeated_rows(log: DataFrame) -> DataFrame:
    """Log rows that occur more than once, with their number of copies."""
    return (log.groupBy(*schemas.LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def profile_repeats(info: DataFrame) -> DataFrame:
    """Users with two or more profile rows and how many distinct versions they have."""
    return (info.groupBy("user_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct("age_range", "gender")).alias("versions"))
            .where(F.col("rows") >= 2))


def pair_checks(train: DataFrame, test: DataFrame, info: DataFrame, log: DataFrame) -> DataFrame:
    """Row, key, label, profile and activity checks of both pair tables."""
    pairs = (train.select(F.lit(0).alias("t"), "user_id", "merchant_id", "label")
             .unionByName(test.select(F.lit(1).alias("t"), "user_id", "merchant_id",
                                      F.lit(None).cast("int").alias("label"))))
    users = info.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    keys = (pairs.select("user_id", F.col("merchant_id").alias("seller_id"))
            .where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()).distinct())
    active = (log.join(keys, ["user_id", "seller_id"], "left_semi")
              .select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
              .withColumn("has_activity", F.lit(True)))
    in_train = train.select("user_id").distinct().withColumn("in_train", F.lit(True))
    in_test = test.select("user_id").distinct().withColumn("in_test", F.lit(True))
    shared = (in_train.join(in_test, "user_id", "inner")
              .agg(F.count(F.lit(1)).alias("shared_users")))
    flagged = (pairs.join(users, "user_id", "left")
               .join(active, ["user_id", "merchant_id"], "left"))
    is_train = F.col("t") == 0
    per_table = flagged.groupBy("t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("user_id", "merchant_id")).alias("distinct_pairs"),
        F.count_if(F.col("user_id").isNull() | F.col("merchant_id").isNull()).alias("null_keys"),
        F.count_if(is_train & ~F.coalesce(F.col("label").isin(0, 1), F.lit(False))).alias("bad_labels"),
        F.count_if(is_train & (F.col("label") == 1)).alias("positives"),
        F.count_if(F.col("has_profile").isNull()).alias("no_profile"),
        F.count_if(F.col("has_activity").isNull()).alias("no_activity"))
    names = F.when(F.col("t") == 0, "train_pairs").otherwise("test_pairs")
    tables = literal_rows(train.sparkSession, ["t"], [(0,), (1,)])
    return (attach_scalar(tables.join(per_table, "t", "left").fillna(0), shared).orderBy("t")
            .select(names.alias("table_name"), "rows", "distinct_pairs", "null_keys",
                    "bad_labels", "positives", "no_profile", "no_activity", "shared_users"))


def _copies(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct row of two tables with its number of copies in each; nulls are equal."""
    sides = landed.select("*", F.lit(1).alias("l"), F.lit(0).alias("s")).unionByName(
        stored.select(*landed.columns, F.lit(0).alias("l"), F.lit(1).alias("s")))
    return sides.groupBy(*landed.columns).agg(F.sum("l").alias("landed"), F.sum("s").alias("stored"))


def load_check(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table, how many landed records and stored rows match one to one.

    ``tables`` maps each name to its landed records and its stored rows. Rows
    match when all columns of the landed records are equal, so three landed
    and two stored copies give two matches. A table without rows has a row of
    zeros.
    """
    def compared(name: str, landed: DataFrame, stored: DataFrame) -> DataFrame:
        sums = _copies(landed, stored).agg(
            *[F.coalesce(F.sum(n), F.lit(0)).alias(a) for n, a in (
                (F.col("landed"), "landed"), (F.col("stored"), "stored"), (F.least("landed", "stored"), "matched"))])
        return sums.select(F.lit(name).alias("table_name"), "*", (F.col("landed") - F.col("matched")).alias("landed_only"),
                           (F.col("stored") - F.col("matched")).alias("stored_only"))

    return reduce(DataFrame.unionByName, [compared(name, *sides) for name, sides in tables.items()])


def lost_records(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed records without a stored match, with the number of copies missing."""
    return (_copies(landed, stored).where(F.col("landed") > F.col("stored"))
            .select(*landed.columns, (F.col("landed") - F.col("stored")).alias("copies")))


LOG_REPEATED_ROWS_SQL = """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type,
       CAST(count(*) AS BIGINT) AS copies
FROM user_log GROUP BY ALL HAVING count(*) >= 2
"""

PROFILE_REPEATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (coalesce(CAST(age_range AS VARCHAR), '?'), coalesce(CAST(gender AS VARCHAR), '?'))) AS BIGINT) AS versions
FROM user_info GROUP BY user_id HAVING count(*) >= 2
"""

LOG_COLUMN_PROFILE_SQL = """
WITH s AS (
  SELECT 1 AS p, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS v, user_id <= 0 AS bad FROM user_log
  UNION ALL SELECT 2, 'item_id', CAST(item_id AS VARCHAR), item_id <= 0 FROM user_log
  UNION ALL SELECT 3, 'cat_id', CAST(cat_id AS VARCHAR), cat_id <= 0 FROM user_log
  UNION ALL SELECT 4, 'seller_id', CAST(seller_id AS VARCHAR), seller_id <= 0 FROM user_log
  UNION ALL SELECT 5, 'brand_id', CAST(brand_id AS VARCHAR), brand_id <= 0 FROM user_log
  UNION ALL SELECT 6, 'time_stamp', time_stamp,
    NOT (regexp_full_match(time_stamp, '[0-9]{4}')
         AND try_strptime('2001' || time_stamp, '%Y%m%d') IS NOT NULL) FROM user_log
  UNION ALL SELECT 7, 'action_type', CAST(action_type AS VARCHAR), action_type NOT BETWEEN 0 AND 3 FROM user_log)
SELECT column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND bad) AS BIGINT) AS invalid
FROM s GROUP BY p, column_name ORDER BY p
"""

PAIR_CHECKS_SQL = """
WITH p AS (SELECT 0 AS t, user_id, merchant_id, label FROM train_pairs
           UNION ALL SELECT 1, user_id, merchant_id, NULL FROM test_pairs),
act AS (SELECT DISTINCT user_id, seller_id FROM user_log),
shared AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id FROM train_pairs
                                      INTERSECT SELECT DISTINCT user_id FROM test_pairs))
SELECT CASE WHEN t = 0 THEN 'train_pairs' ELSE 'test_pairs' END AS table_name,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (coalesce(CAST(user_id AS VARCHAR), '?'), coalesce(CAST(merchant_id AS VARCHAR), '?'))) AS BIGINT) AS distinct_pairs,
  CAST(count(*) FILTER (WHERE user_id IS NULL OR merchant_id IS NULL) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE t = 0 AND (label IS NULL OR label NOT IN (0, 1))) AS BIGINT) AS bad_labels,
  CAST(count(*) FILTER (WHERE t = 0 AND label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_info)) AS BIGINT) AS no_profile,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM act a WHERE a.user_id = p.user_id AND a.seller_id = p.merchant_id)) AS BIGINT) AS no_activity,
  CAST((SELECT n FROM shared) AS BIGINT) AS shared_users
FROM p GROUP BY t ORDER BY t
"""
