"""How buyers come back: monthly cohorts, saved items that were bought, and merchants that share buyers.

Each plan reads the log once. Rows are first combined per user and merchant
(or per user, item and merchant), so a hot merchant is spread over its users
and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import filters

# Merchants of one user that are paired with each other in one step.
BLOCK = 256


def repurchase_cohorts(log: DataFrame) -> DataFrame:
    """Share of each month's first-time buyers of a merchant who bought there again, by later month.

    A user and merchant return in a month when the user buys there on a day
    after their first one. Every month from the cohort's own to the last one
    with a purchase has a row. Days are four-digit month-day texts of one year.
    """
    buys = filters.purchases(log).where(F.col("seller_id").isNotNull() & F.col("time_stamp").isNotNull())
    pairs = buys.groupBy("user_id", "seller_id").agg(F.sort_array(F.collect_set("time_stamp")).alias("days"))

    def month(day):
        return F.substring(day, 1, 2).try_cast("int")

    later = F.array_distinct(F.transform(F.slice("days", F.lit(2), F.size("days")), month))
    # One row for the pair itself, at position 0, and one for each month of return.
    steps = pairs.select(month(F.get("days", F.lit(0))).alias("first"), later.alias("later")).select(
        "first", F.posexplode(F.concat(F.array("first"), "later")).alias("at", "month")).where("first is not null and month is not null")
    counts = steps.groupBy("first", "month").agg(
        F.count_if(F.col("at") == 0).alias("pairs"), F.count_if(F.col("at") > 0).alias("returned"),
        F.count_if(F.col("at") == 1).alias("new"))
    # From here on there are at most twelve months squared.
    cohorts = counts.groupBy("first").agg(
        F.sum("pairs").alias("pairs"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("returned", "new")))).alias("by_month"))
    grid = (cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
            .select("first", "pairs", "by_month", F.explode(F.sequence("first", "last")).alias("month"))
            .withColumn("n", F.try_element_at("by_month", F.col("month"))))
    so_far = Window.partitionBy("first").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.select("first", "month", "pairs", F.coalesce("n.returned", F.lit(0)).alias("returned"),
                        F.sum(F.coalesce("n.new", F.lit(0))).over(so_far).alias("returned_so_far"))
            .select(F.lpad(F.col("first").cast("string"), 2, "0").alias("first_month"),
                    F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
                    "pairs", "returned", "returned_so_far", C.ratio("returned_so_far", "pairs").alias("repeat_rate")))


def saved_item_conversion(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Per merchant, the items that users carted or favourited before the day and how many they bought.

    Purchases before the day and on it are counted apart; an item bought at
    both times counts in both.
    """
    a, t = F.col("action_type"), F.col("time_stamp")
    rows = log.where(F.col("item_id").isNotNull() & F.col("seller_id").isNotNull() & (t <= day))

    def any_row(condition):
        return F.coalesce(F.max(condition), F.lit(False))

    items = rows.groupBy("seller_id", "user_id", "item_id").agg(
        any_row(a.isin(schemas.CART, schemas.FAVOURITE) & (t < day)).alias("saved"),
        any_row((a == schemas.BUY) & (t < day)).alias("before"),
        any_row((a == schemas.BUY) & (t == day)).alias("on_day")).where("saved")
    users = items.groupBy("seller_id", "user_id").agg(
        F.count("*").alias("saved"), F.count_if("before").alias("before"), F.count_if("on_day").alias("on_day"))
    return (users.groupBy("seller_id").agg(
                F.sum("saved").alias("saved"), F.count("*").alias("savers"),
                F.sum("before").alias("bought_before"), F.sum("on_day").alias("bought_on_day"))
            .withColumn("conversion", C.ratio("bought_on_day", "saved")))


def common_buyers(log: DataFrame) -> DataFrame:
    """Buyers that two merchants have in common: a, b, common_buyers, with a <= b.

    A merchant paired with itself gives its number of buyers. Users with the
    same set of merchants are counted together. A set holds each merchant once, so it is
    bounded by the number of merchants, however active its user is; large sets
    are cut into blocks, whose pairs are opened in many tasks.
    """
    sets = (filters.purchases(log).where(F.col("seller_id").isNotNull())
            .groupBy("user_id").agg(F.sort_array(F.collect_set("seller_id")).alias("merchants"))
            .groupBy("merchants").agg(F.count("*").alias("users")))
    starts = F.sequence(F.lit(1), F.size("merchants"), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice("merchants", at, F.lit(BLOCK)))
    pairs = (sets.select("users", blocks.alias("blocks")).select("users", "blocks", F.posexplode("blocks").alias("at", "left"))
             .select("users", "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
             .repartition("left", "right"))
    return (pairs.select("users", "right", F.explode("left").alias("a"))
            .select("users", "a", F.explode(F.filter("right", lambda b: b >= F.col("a"))).alias("b"))
            .groupBy("a", "b").agg(F.sum("users").alias("common_buyers")))


def related_merchants(log: DataFrame, k: int = 10) -> DataFrame:
    """For every merchant, the ``k`` others whose buyers overlap most with its own.

    Similarity is common buyers ÷ users who bought at either.
    """
    common = common_buyers(log)
    both = common.select("common_buyers", F.inline(F.array_distinct(F.array(
        F.struct(F.col("a").alias("seller_id"), F.col("b").alias("related_id")),
        F.struct(F.col("b").alias("seller_id"), F.col("a").alias("related_id"))))))
    itself = F.when(F.col("seller_id") == F.col("related_id"), F.col("common_buyers"))
    either = (F.max(itself).over(Window.partitionBy("related_id")) + F.max(itself).over(Window.partitionBy("seller_id"))
              - F.col("common_buyers"))
    closest = Window.partitionBy("seller_id").orderBy(F.col("similarity").desc(), "related_id")
    return (both.withColumn("similarity", C.ratio("common_buyers", either)).where("seller_id <> related_id")
            .withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
            .select("seller_id", "rank", "related_id", "common_buyers", "similarity"))


# DuckDB statements of the same results, used to test the Spark plans.
REPURCHASE_COHORTS_SQL = """
WITH buys AS (SELECT DISTINCT user_id, seller_id, time_stamp AS day FROM user_log
              WHERE action_type = 2 AND seller_id IS NOT NULL AND time_stamp IS NOT NULL),
firsts AS (SELECT user_id, seller_id, min(day) AS first_day FROM buys GROUP BY ALL),
months AS (SELECT lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) r(m)),
returns AS (SELECT DISTINCT user_id, seller_id, first_day[1:2] AS first_month, day[1:2] AS month
            FROM buys JOIN firsts USING (user_id, seller_id) WHERE day > first_day),
sizes AS (SELECT first_day[1:2] AS first_month, count(*) AS pairs FROM firsts GROUP BY ALL),
grid AS (SELECT first_month, month, pairs FROM sizes JOIN months ON month >= first_month
         WHERE month <= (SELECT max(day[1:2]) FROM buys))
SELECT g.first_month, g.month, pairs, count(*) FILTER (WHERE r.month = g.month) AS returned,
  count(DISTINCT (user_id, seller_id)) FILTER (WHERE user_id IS NOT NULL) AS returned_so_far,
  count(DISTINCT (user_id, seller_id)) FILTER (WHERE user_id IS NOT NULL) / pairs AS repeat_rate
FROM grid g LEFT JOIN returns r ON r.first_month = g.first_month AND r.month <= g.month
GROUP BY g.first_month, g.month, pairs
"""

SAVED_ITEM_CONVERSION_SQL = f"""
WITH rows AS (SELECT DISTINCT user_id, item_id, seller_id, time_stamp AS day, action_type FROM user_log
              WHERE item_id IS NOT NULL AND seller_id IS NOT NULL AND time_stamp IS NOT NULL),
saved AS (SELECT DISTINCT user_id, item_id, seller_id FROM rows WHERE action_type IN (1, 3) AND day < '{schemas.SALE_DAY}'),
before AS (SELECT DISTINCT user_id, item_id, seller_id, true AS b FROM rows WHERE action_type = 2 AND day < '{schemas.SALE_DAY}'),
sale AS (SELECT DISTINCT user_id, item_id, seller_id, true AS s FROM rows WHERE action_type = 2 AND day = '{schemas.SALE_DAY}')
SELECT seller_id, count(*) AS saved, count(DISTINCT user_id) AS savers, count(b) AS bought_before,
  count(s) AS bought_on_day, count(s) / count(*) AS conversion
FROM saved LEFT JOIN before USING (user_id, item_id, seller_id) LEFT JOIN sale USING (user_id, item_id, seller_id)
GROUP BY seller_id
"""

RELATED_MERCHANTS_SQL = """
WITH buyers AS (SELECT DISTINCT user_id, seller_id FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL),
sizes AS (SELECT seller_id, count(*) AS n FROM buyers GROUP BY ALL),
common AS (SELECT x.seller_id, y.seller_id AS related_id, count(*) AS common_buyers
           FROM buyers x JOIN buyers y ON x.user_id = y.user_id AND x.seller_id <> y.seller_id GROUP BY ALL),
scored AS (SELECT common.*, common_buyers / (s.n + r.n - common_buyers) AS similarity
           FROM common JOIN sizes s USING (seller_id) JOIN sizes r ON r.seller_id = related_id)
SELECT seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY similarity DESC, related_id) AS rank,
  related_id, common_buyers, similarity
FROM scored QUALIFY rank <= 10
"""
