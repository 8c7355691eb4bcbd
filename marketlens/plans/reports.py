"""Text report lines of the four sale-day reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.plans import demographics, rankings

# The ranking label "cart + buy + favourite"; its second character of the
# cart word is U+2ECB.
ENGAGEMENT_LABEL = "添加购物⻋+购买+添加收藏夹"
# "buyers who are {male|female}: {n}, share: {pct}%" with full-width punctuation.
GENDER_LINE = "购买了商品的{}人数：{}，比例：{}%"
GENDER_WORDS = {"male": "男性", "female": "女性"}
# "people in age band {band}: {n}, share: {pct}%".
AGE_LINE = "年龄区间为{}的人数：{}，比例：{}%"


def ranking_lines(ranked: DataFrame, key: str) -> DataFrame:
    """'rank {rank}: {key}={id}, <label>={actions}' for each ranked row."""
    line = F.format_string(f"rank %d: {key}=%d, {ENGAGEMENT_LABEL}=%d",
                           F.col("rank"), F.col(key), F.col("actions"))
    return ranked.select("rank", line.alias("line"))


def item_ranking_report_lines(log: DataFrame, **params) -> DataFrame:
    return ranking_lines(rankings.hottest_items(log, **params), "item_id")


def merchant_ranking_report_lines(log: DataFrame, info: DataFrame, **params) -> DataFrame:
    return ranking_lines(rankings.popular_merchants_young(log, info, **params), "seller_id")


def gender_lines(shares: DataFrame) -> DataFrame:
    word = F.when(F.col("gender_name") == "male", GENDER_WORDS["male"]).otherwise(GENDER_WORDS["female"])
    line = F.format_string(GENDER_LINE.replace("%", "%%").format("%s", "%d", "%s"), word, F.col("buyers"),
                           C.fixed("pct", 2))
    position = F.when(F.col("gender") == 1, 1).otherwise(2).cast("int")
    return shares.select(position.alias("position"), line.alias("line"))


def age_lines(shares: DataFrame) -> DataFrame:
    line = F.format_string(AGE_LINE.replace("%", "%%").format("%s", "%d", "%s"), F.col("age_band"), F.col("buyers"),
                           C.fixed("pct", 2))
    return shares.select(F.col("band").alias("position"), line.alias("line"))


def gender_report_lines(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    return gender_lines(demographics.buyer_gender_share(log, info, day))


def age_report_lines(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    return age_lines(demographics.buyer_age_share(log, info, day))


def sale_day_reports(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                     actions: Iterable[int] = schemas.ENGAGEMENTS,
                     ages: Iterable[int] = schemas.YOUNG_AGES, k: int = 100) -> dict[str, DataFrame]:
    """The four sale-day reports as (position, line) frames, keyed by report name."""
    actions, ages = tuple(actions), tuple(ages)
    return {
        "items": ranking_lines(rankings.hottest_items(log, day, actions, k), "item_id")
        .withColumnRenamed("rank", "position"),
        "merchants": ranking_lines(
            rankings.popular_merchants_young(log, info, day, actions, ages, k), "seller_id")
        .withColumnRenamed("rank", "position"),
        "gender": gender_report_lines(log, info, day),
        "age": age_report_lines(log, info, day),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All report lines in one frame: report, position, line."""
    out = None
    for name, df in reports.items():
        part = df.select(F.lit(name).alias("report"), F.col("position").cast("int"), "line")
        out = part if out is None else out.unionByName(part)
    return out
