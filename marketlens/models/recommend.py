"""Merchant recommendations from what users did before a day.

Matrix factorisation on implicit feedback: every visit tells that a merchant
suits a user, and users with like histories lend each other merchants that they
have not seen.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import filters, joins, ranking
from marketlens.session import checkpoint_root, scratch_path

FACTORS, PASSES, CONFIDENCE, PENALTY, SEED = 32, 10, 10.0, 0.1, 1111
TOP = 10


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """Distinct keys with numbers from 0 without gaps, as the solver needs them.

    Each written part is numbered by itself; only the parts' sizes are added up in one place.
    """
    path = scratch_path(keys.sparkSession, "numbers")
    in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    keys.select(key).distinct().select(key, F.spark_partition_id().alias("part"), in_part.alias("nth")).write.parquet(path)
    saved = keys.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return saved.join(firsts, "part").select(key, (F.col("first") + F.col("nth")).cast("int").alias(number))


def visits_before(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Log rows of every user and merchant before the day."""
    return (log.where(F.col("seller_id").isNotNull() & (F.col("time_stamp") < day))
            .groupBy("user_id", "seller_id").agg(F.count("*").alias("visits")))


def recommend_merchants(log: DataFrame, day: str = schemas.SALE_DAY, k: int = TOP) -> DataFrame:
    """The ``k`` merchants that suit each user best, learned from all rows before the day.

    Visited merchants may be among them. Many visits count less than
    proportionally. Users without a row before the day get none.
    """
    spark = log.sparkSession
    checkpoint_root(spark)  # the solver cuts its lineage there
    path = scratch_path(spark, "visits")
    visits_before(log, day).write.parquet(path)
    visits = spark.read.parquet(path)
    if visits.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, seller_id bigint, score double")
    users, merchants = numbered(visits, "user_id", "user"), numbered(visits, "seller_id", "merchant")
    rows = visits.join(users, "user_id").join(merchants, "seller_id").select("user", "merchant", F.log1p("visits").alias("weight"))
    model = ALS(rank=FACTORS, maxIter=PASSES, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=SEED,
                userCol="user", itemCol="merchant", ratingCol="weight").fit(rows)
    best = model.recommendForAllUsers(k).select("user", F.inline("recommendations")).join(merchants, "merchant").join(users, "user")
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), "seller_id")
    return best.select("user_id", F.row_number().over(order).alias("rank"), "seller_id", F.col("rating").cast("double").alias("score"))


def purchases_found(log: DataFrame, recommended: DataFrame, day: str = schemas.SALE_DAY, k: int = TOP) -> DataFrame:
    """The share of the day's purchases that recommendations foresaw, beside that of plain popularity.

    Purchases are distinct users and merchants, of users with a history. Plain
    popularity gives everyone the ``k`` merchants with the most rows before the day.
    """
    visits = visits_before(log, day)
    bought = (filters.purchases(filters.on_day(log, day)).where("seller_id is not null").select("user_id", "seller_id").distinct()
              .join(visits.select("user_id").distinct(), "user_id", "left_semi"))
    popular = ranking.top_k(visits.groupBy("seller_id").agg(F.sum("visits").alias("rows")), "seller_id", "rows", k)
    popular = popular.agg(F.collect_list("seller_id").alias("popular"))
    hits = joins.attach_scalar(bought, popular).join(
        recommended.select("user_id", "seller_id", F.lit(True).alias("found")), ["user_id", "seller_id"], "left")
    return (hits.agg(F.count("*").alias("purchases"), F.count("found").alias("found"),
                     F.count_if(F.array_contains("popular", F.col("seller_id"))).alias("found_by_popularity"))
            .withColumn("share", C.ratio("found", "purchases")).withColumn("popularity_share", C.ratio("found_by_popularity", "purchases")))
