"""Who buys: gender and age-band splits of distinct buyers.

Buyers are distinct users with a buy action on a day. Profiles are semi-joined
to the buyers and users are counted distinctly per segment, so every user
counts once however often log or profile rows repeat. Every segment appears
in the output, with 0 when empty; shares are of the known segments only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import aggregates, filters, joins


class ConflictingProfiles(ValueError):
    """Raised when a user's profile rows disagree."""


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def gender_segments(spark: SparkSession) -> DataFrame:
    """The two known genders in report order (male first)."""
    return C.literal_rows(spark, ["position", "gender", "gender_name"],
                          [(pos, code, name) for pos, (code, name) in enumerate(schemas.GENDERS, start=1)])


def age_segments(spark: SparkSession) -> DataFrame:
    """The seven age bands, youngest first."""
    return C.literal_rows(spark, ["band", "age_band"],
                          [(b, label) for b, label, _ in schemas.AGE_BANDS])


def buyers_on(log: DataFrame, day: str | None = schemas.SALE_DAY) -> DataFrame:
    """Distinct users with a buy action (on ``day``, or on any day if None)."""
    rows = filters.purchases(log)
    if day is not None:
        rows = filters.on_day(rows, day)
    return rows.select("user_id").distinct()


def sale_day_buyers(log: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Each user who bought on the day, with buy rows and distinct merchants."""
    return (filters.purchases(filters.on_day(log, day))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("buys"),
                 F.count_distinct("seller_id").alias("merchants")))


def _with_share(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    return aggregates.share_of_total(counts, "buyers", by or [])


def buyer_gender_share(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Male and female counts of the day's buyers, and their percentages."""
    known = filters.with_gender(joins.one_profile_per_user(info)).select("user_id", "gender")
    counts = (joins.buyer_profiles(known, buyers_on(log, day))
              .groupBy("gender").agg(F.count_distinct("user_id").alias("buyers")))
    segs = gender_segments(_spark(log))
    out = (segs.join(counts, "gender", "left")
           .withColumn("buyers", F.coalesce("buyers", F.lit(0)).cast("bigint")))
    return _with_share(out).orderBy("position").select("gender", "gender_name", "buyers", "pct")


def buyer_age_share(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """Counts and percentages of the day's buyers in the seven age bands."""
    profiles = buyer_profiles(log, info, day)
    out = aggregates.age_band_counts(profiles, age_segments(_spark(log)))
    return _with_share(out).orderBy("band").select("band", "age_band", "buyers", "pct")


def _daily_buyers(log: DataFrame) -> DataFrame:
    return (filters.purchases(log).where(F.col("time_stamp").isNotNull())
            .select("time_stamp", "user_id").distinct())


def _share_by_day(log: DataFrame, info: DataFrame, segment: Column, segments: dict[int, Column]) -> DataFrame:
    """Each day's distinct buyers in each of a few segments, all counted in one aggregation.

    ``segments`` maps each code of ``segment`` to the columns that describe it.
    """
    profile = joins.one_profile_per_user(info).select("user_id", segment.alias("segment"))
    days = _daily_buyers(log).join(profile, "user_id", "left").groupBy("time_stamp").agg(F.array(*[
        F.struct(of.alias("of"), F.count_if(F.col("segment") == code).alias("buyers")) for code, of in segments.items()]).alias("counts"))
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, c: n + c["buyers"])
    return (days.select("time_stamp", total.alias("total"), F.inline("counts"))
            .select("time_stamp", "of.*", "buyers", C.share_pct("buyers", "total").alias("pct")))


def buyer_gender_share_by_day(log: DataFrame, info: DataFrame) -> DataFrame:
    """The gender split of distinct buyers for every day with a buy."""
    return _share_by_day(log, info, F.col("gender"), {
        code: F.struct(F.lit(code).alias("gender")) for code, _ in schemas.GENDERS})


def buyer_age_share_by_day(log: DataFrame, info: DataFrame) -> DataFrame:
    """The age-band split of distinct buyers for every day with a buy."""
    return _share_by_day(log, info, C.age_band("age_range"), {
        band: F.struct(F.lit(band).alias("band"), F.lit(label).alias("age_band")) for band, label, _ in schemas.AGE_BANDS})


def profile_conflicts(info: DataFrame) -> DataFrame:
    """Users whose profile rows disagree (more than one distinct version)."""
    return (info.groupBy("user_id")
            .agg(F.count_distinct(F.struct("age_range", "gender")).alias("versions"))
            .where(F.col("versions") > 1))


def require_consistent_profiles(info: DataFrame) -> None:
    """Fail when any user has disagreeing profile rows."""
    bad = profile_conflicts(info).limit(5).collect()
    if bad:
        raise ConflictingProfiles(
            "conflicting profile rows for users " + ", ".join(str(r.user_id) for r in bad))


def buyer_profiles(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY,
                   check: bool = True) -> DataFrame:
    """The stored profile of every buyer of the day who has one.

    Identical profile copies give one row; disagreeing copies make the query
    fail when it runs rather than pick one (unless ``check`` is off).
    """
    profiles = joins.buyer_profiles(info, buyers_on(log, day))
    return joins.one_profile_per_user(profiles, strict=check)


def merchant_buyer_demographics(log: DataFrame, info: DataFrame,
                                day: str = schemas.SALE_DAY) -> DataFrame:
    """Each merchant's distinct buyers of the day by age band and gender."""
    buyers = (filters.purchases(filters.on_day(log, day))
              .where(F.col("seller_id").isNotNull())
              .select("seller_id", "user_id").distinct())
    profile = joins.one_profile_per_user(info)
    return (buyers.join(profile, "user_id", "left")
            .select("seller_id", "user_id",
                    F.coalesce(C.age_band("age_range"), F.lit(0)).alias("band"),
                    C.gender_group("gender").alias("gender_group"))
            .groupBy("seller_id", "band", "gender_group")
            .agg(F.count_distinct("user_id").alias("buyers")))


BUYER_GENDER_SHARE_SQL = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2),
known AS (SELECT DISTINCT user_id, gender FROM user_info WHERE gender IN (0, 1)),
counts AS (SELECT k.gender, count(DISTINCT k.user_id) AS n FROM known k JOIN buyers b USING (user_id) GROUP BY k.gender),
segs AS (SELECT * FROM (VALUES (1, 1, 'male'), (2, 0, 'female')) t(position, gender, gender_name)),
full_ AS (SELECT s.position, s.gender, s.gender_name, CAST(coalesce(c.n, 0) AS BIGINT) AS buyers
          FROM segs s LEFT JOIN counts c USING (gender))
SELECT CAST(gender AS INTEGER) AS gender, gender_name, buyers,
       CASE WHEN sum(buyers) OVER () > 0
            THEN round(100.0 * buyers / sum(buyers) OVER (), 2) END AS pct
FROM full_ ORDER BY position
"""

BUYER_AGE_SHARE_SQL = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2),
banded AS (SELECT DISTINCT user_id,
                  CASE WHEN age_range BETWEEN 1 AND 6 THEN age_range WHEN age_range IN (7, 8) THEN 7 END AS band
           FROM user_info WHERE age_range BETWEEN 1 AND 8),
counts AS (SELECT band, count(DISTINCT user_id) AS n FROM banded JOIN buyers USING (user_id) GROUP BY band),
segs AS (SELECT * FROM (VALUES (1, '<18'), (2, '[18, 24]'), (3, '[25, 29]'), (4, '[30, 34]'),
                               (5, '[35, 39]'), (6, '[40, 49]'), (7, '≥50')) t(band, age_band)),
full_ AS (SELECT s.band, s.age_band, CAST(coalesce(c.n, 0) AS BIGINT) AS buyers
          FROM segs s LEFT JOIN counts c USING (band))
SELECT CAST(band AS INTEGER) AS band, age_band, buyers,
       CASE WHEN sum(buyers) OVER () > 0
            THEN round(100.0 * buyers / sum(buyers) OVER (), 2) END AS pct
FROM full_ ORDER BY band
"""

SALE_DAY_BUYERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS buys, CAST(count(DISTINCT seller_id) AS BIGINT) AS merchants
FROM user_log WHERE time_stamp = '1111' AND action_type = 2 GROUP BY user_id
"""

BUYER_PROFILES_SQL = """
SELECT DISTINCT user_id, age_range, gender FROM user_info
WHERE user_id IN (SELECT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2)
"""

MERCHANT_BUYER_DEMOGRAPHICS_SQL = """
WITH buyers AS (SELECT DISTINCT seller_id, user_id FROM user_log
                WHERE time_stamp = '1111' AND action_type = 2 AND seller_id IS NOT NULL),
prof AS (SELECT DISTINCT user_id, age_range, gender FROM user_info)
SELECT b.seller_id,
       CAST(CASE WHEN p.age_range BETWEEN 1 AND 6 THEN p.age_range WHEN p.age_range IN (7, 8) THEN 7 ELSE 0 END AS INTEGER) AS band,
       CASE WHEN p.gender = 1 THEN 'male' WHEN p.gender = 0 THEN 'female' ELSE 'unknown' END AS gender_group,
       CAST(count(DISTINCT b.user_id) AS BIGINT) AS buyers
FROM buyers b LEFT JOIN prof p USING (user_id)
GROUP BY 1, 2, 3
"""

BUYER_GENDER_SHARE_BY_DAY_SQL = """
WITH buyers AS (SELECT DISTINCT time_stamp, user_id FROM user_log WHERE action_type = 2 AND time_stamp IS NOT NULL),
days AS (SELECT DISTINCT time_stamp FROM buyers),
known AS (SELECT DISTINCT user_id, gender FROM user_info WHERE gender IN (0, 1)),
counts AS (SELECT b.time_stamp, k.gender, count(DISTINCT b.user_id) AS n
           FROM buyers b JOIN known k USING (user_id) GROUP BY 1, 2),
grid AS (SELECT d.time_stamp, g.gender FROM days d CROSS JOIN (VALUES (1), (0)) g(gender)),
full_ AS (SELECT g.time_stamp, g.gender, CAST(coalesce(c.n, 0) AS BIGINT) AS buyers
          FROM grid g LEFT JOIN counts c USING (time_stamp, gender))
SELECT time_stamp, CAST(gender AS INTEGER) AS gender, buyers,
       CASE WHEN sum(buyers) OVER (PARTITION BY time_stamp) > 0
            THEN round(100.0 * buyers / sum(buyers) OVER (PARTITION BY time_stamp), 2) END AS pct
FROM full_
"""

BUYER_AGE_SHARE_BY_DAY_SQL = """
WITH buyers AS (SELECT DISTINCT time_stamp, user_id FROM user_log WHERE action_type = 2 AND time_stamp IS NOT NULL),
days AS (SELECT DISTINCT time_stamp FROM buyers),
banded AS (SELECT DISTINCT user_id,
                  CASE WHEN age_range BETWEEN 1 AND 6 THEN age_range WHEN age_range IN (7, 8) THEN 7 END AS band
           FROM user_info WHERE age_range BETWEEN 1 AND 8),
counts AS (SELECT b.time_stamp, a.band, count(DISTINCT b.user_id) AS n
           FROM buyers b JOIN banded a USING (user_id) GROUP BY 1, 2),
segs AS (SELECT * FROM (VALUES (1, '<18'), (2, '[18, 24]'), (3, '[25, 29]'), (4, '[30, 34]'),
                               (5, '[35, 39]'), (6, '[40, 49]'), (7, '≥50')) t(band, age_band)),
grid AS (SELECT d.time_stamp, s.band, s.age_band FROM days d CROSS JOIN segs s),
full_ AS (SELECT g.time_stamp, g.band, g.age_band, CAST(coalesce(c.n, 0) AS BIGINT) AS buyers
          FROM grid g LEFT JOIN counts c USING (time_stamp, band))
SELECT time_stamp, CAST(band AS INTEGER) AS band, age_band, buyers,
       CASE WHEN sum(buyers) OVER (PARTITION BY time_stamp) > 0
            THEN round(100.0 * buyers / sum(buyers) OVER (PARTITION BY time_stamp), 2) END AS pct
FROM full_
"""
