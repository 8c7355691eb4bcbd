"""Row filters and projections over the log and profile tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas


def on_day(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Keep one day's actions; the day is compared as exact text."""
    return log.where(F.col("time_stamp") == F.lit(day))


def with_actions(log: DataFrame, actions: Iterable[int] = schemas.ENGAGEMENTS) -> DataFrame:
    """Keep rows whose action code is in the set (null never matches)."""
    return log.where(F.col("action_type").isin(*actions))


def engagements(log: DataFrame, actions: Iterable[int] = schemas.ENGAGEMENTS) -> DataFrame:
    """Cart, buy and favourite actions."""
    return with_actions(log, actions)


def purchases(log: DataFrame) -> DataFrame:
    """Buy actions only."""
    return log.where(F.col("action_type") == schemas.BUY)


def young_users(info: DataFrame, ages: Iterable[int] = schemas.YOUNG_AGES) -> DataFrame:
    """Profiles of users under 30; unknown or null age is not young."""
    return info.where(F.col("age_range").isin(*ages))


def with_gender(info: DataFrame, codes: Iterable[int] = (0, 1)) -> DataFrame:
    """Profiles of a known gender."""
    return info.where(F.col("gender").isin(*codes))
