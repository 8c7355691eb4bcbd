"""Joins between actions, profiles, pairs and per-pair statistics.

None of these forces a broadcast: profiles and pairs grow with the number of
users, so the strategy is left to the optimizer and adaptive execution, which
broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_actions(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every action of a cohort member, once, however often the member's
    profile repeats (a semi join never multiplies rows)."""
    return log.join(cohort.select("user_id"), "user_id", "left_semi")


def buyer_profiles(info: DataFrame, buyers: DataFrame) -> DataFrame:
    """Profiles of users among ``buyers``; buyers with no profile vanish."""
    return info.join(buyers.select("user_id"), "user_id", "left_semi")


def one_profile_per_user(info: DataFrame, strict: bool = True) -> DataFrame:
    """One profile row per user, from identical repeated rows.

    A single per-user aggregation keeps the smallest and largest
    (age_range, gender) version; with ``strict``, a user whose versions
    differ makes the query fail when it runs (no extra pass over the
    profiles), otherwise the smallest version is kept.
    """
    version = F.struct("age_range", "gender")
    per_user = info.groupBy("user_id").agg(F.min(version).alias("lo"), F.max(version).alias("hi"))
    profile = F.col("lo")
    if strict:
        profile = F.when(F.col("lo").eqNullSafe(F.col("hi")), F.col("lo")).otherwise(
            F.raise_error(F.concat(F.lit("conflicting profile rows for user "),
                                   F.col("user_id").cast("string"))))
    return per_user.select("user_id", profile.getField("age_range").alias("age_range"),
                           profile.getField("gender").alias("gender"))


def attach_profile(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Add age and gender to pairs, keeping pairs without a profile.

    ``info`` must hold one row per user (see :func:`one_profile_per_user`).
    """
    return pairs.join(info.select("user_id", "age_range", "gender"), "user_id", "left")


def attach_activity(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Add per-pair statistics keyed by (user_id, merchant_id); pairs with
    no activity get nulls."""
    return pairs.join(stats, ["user_id", "merchant_id"], "left")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where two nulls are equal, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        out = out.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if k in keys else F.col(k)
                           for k in left.columns],
                         *[c for c in right.columns if c not in keys])
    return out.drop(*[f"__r_{k}" for k in keys])


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate (no grouping), so it has exactly one
    row and is safe to broadcast.
    """
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one")
            .drop("__one"))
