"""User-merchant pair features and label statistics for the repeat-buyer models.

``pair_features`` reads the log once: the log is semi-joined to the set of
pair keys (train and test together), so only rows of pairs that will be
scored reach the aggregation, and the aggregation reuses the join's hash
partitioning on (user_id, seller_id) instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import aggregates, joins


def labelled_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test pairs in one frame with a ``split`` column."""
    return (train.select(F.lit("train").alias("split"), "user_id", "merchant_id",
                         F.col("label").cast("int").alias("label"))
            .unionByName(test.select(F.lit("test").alias("split"), "user_id", "merchant_id",
                                     F.lit(None).cast("int").alias("label"))))


def pair_features(train: DataFrame, test: DataFrame, info: DataFrame, log: DataFrame,
                  check_profiles: bool = True) -> DataFrame:
    """Profile codes and the eight activity counts of every train and test pair.

    Counts are null for a pair with no activity. A user with disagreeing
    profile rows makes the job fail (when ``check_profiles``), because the
    pair would otherwise get an arbitrary profile.
    """
    return features_of(labelled_pairs(train, test), info, log, check_profiles)


def features_of(pairs: DataFrame, info: DataFrame, log: DataFrame,
                check_profiles: bool = True) -> DataFrame:
    """Attach profile and activity features to (split, user_id, merchant_id, label) rows."""
    keys = (pairs.select("user_id", F.col("merchant_id").alias("seller_id"))
            .where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()).distinct())
    relevant = log.join(keys, ["user_id", "seller_id"], "left_semi")
    stats = (aggregates.pair_activity(relevant)
             .withColumnRenamed("seller_id", "merchant_id"))
    profile = joins.one_profile_per_user(info, strict=check_profiles)
    out = joins.attach_profile(joins.attach_activity(pairs, stats), profile)
    return out.select("split", "user_id", "merchant_id", "label", "age_range", "gender",
                      *schemas.COUNT_FEATURES)


def train_features(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "train")


def profile_fill_values(train_rows: DataFrame, gender_strategy: str = "mean") -> DataFrame:
    """Mean codes over training pairs and the values that fill missing codes.

    Age fills with the mean rounded half up; gender with 1 when its mean is at
    least 0.5, else 0 (``gender_strategy="mode"`` takes the most frequent
    code instead, smallest on ties); an all-null column fills with 0.
    """
    stats = train_rows.agg(F.count(F.lit(1)).alias("pairs"),
                           F.avg("age_range").alias("age_mean"),
                           F.avg("gender").alias("gender_mean"),
                           F.mode("gender", deterministic=True).alias("gender_mode"))
    if gender_strategy == "mode":
        gender_fill = F.coalesce(F.col("gender_mode"), F.lit(0))
    elif gender_strategy == "mean":
        gender_fill = F.when(F.col("gender_mean") >= 0.5, 1).otherwise(0)
    else:
        raise ValueError(f"unknown gender strategy {gender_strategy!r}")
    return (stats.withColumn("age_fill", F.coalesce(C.round_half_up("age_mean"), F.lit(0)).cast("int"))
            .withColumn("gender_fill", gender_fill.cast("int"))
            .drop("gender_mode"))


def fill_features(features: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill null codes from the one-row ``fills`` and null counts with 0.

    The result keeps one double column per feature, in vector order.
    """
    f = joins.attach_scalar(features, fills.select("age_fill", "gender_fill"))
    return f.select(
        *[c for c in features.columns if c not in schemas.FEATURES],
        F.coalesce("age_range", "age_fill").cast("double").alias("age_range"),
        F.coalesce("gender", "gender_fill").cast("double").alias("gender"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in schemas.COUNT_FEATURES])


def model_inputs(features: DataFrame) -> DataFrame:
    """Filled feature columns for every pair, fills taken from training rows only."""
    fills = profile_fill_values(train_features(features))
    return fill_features(features, fills)


def model_input_vectors(features: DataFrame) -> DataFrame:
    """Every pair with its ten filled features as an array of doubles."""
    filled = model_inputs(features)
    return filled.select("split", "user_id", "merchant_id", "label",
                         F.array(*[F.col(c) for c in schemas.FEATURES]).alias("features"))


def feature_summary_by_label(features: DataFrame) -> DataFrame:
    """Per label (0 and 1) and feature: rows, non-null rows, mean, population
    stddev, min and max over non-null values (null when there are none)."""
    rows = train_features(features).where(F.col("label").isin(0, 1))
    stacked = rows.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in schemas.FEATURES])))
    stats = stacked.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    grid = C.literal_rows(features.sparkSession, ["label", "position", "feature"],
                          [(label, i, c) for label in (0, 1) for i, c in enumerate(schemas.FEATURES)])
    return (grid.join(stats, ["label", "feature"], "left").orderBy("label", "position")
            .select("label", "feature",
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                    "mean", "stddev", "min_value", "max_value"))


FEATURE_SUMMARY_BY_LABEL_SQL = (
    "WITH t AS (SELECT * FROM (PAIR_FEATURES) WHERE split = 'train' AND label IN (0, 1)), s AS ("
    + " UNION ALL ".join(f"SELECT label, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM t"
                         for c in schemas.FEATURES)
    + """)
SELECT label, feature, CAST(count(*) AS BIGINT) AS pairs, CAST(count(value) AS BIGINT) AS non_null,
       avg(value) AS mean, stddev_pop(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM s GROUP BY label, feature
""")


def valid_labels(train: DataFrame) -> DataFrame:
    return train.where(F.col("label").isin(0, 1))


def majority_class_rate(train: DataFrame) -> DataFrame:
    """Label balance of the training pairs and the accuracy of always guessing the majority."""
    return (valid_labels(train).agg(
                F.count(F.lit(1)).alias("pairs"),
                F.count_if(F.col("label") == 1).alias("positives"),
                F.count_if(F.col("label") == 0).alias("negatives"))
            .select("pairs", "positives", "negatives",
                    C.ratio("positives", "pairs").alias("positive_rate"),
                    C.ratio(F.greatest("positives", "negatives"), "pairs").alias("majority_rate")))


def merchant_repeat_rate(train: DataFrame) -> DataFrame:
    """Share of each merchant's labelled new buyers who bought again."""
    return (valid_labels(train).groupBy("merchant_id").agg(
                F.count(F.lit(1)).alias("pairs"),
                F.count_if(F.col("label") == 1).alias("repeaters"))
            .withColumn("repeat_rate", C.ratio("repeaters", "pairs")))


def repeat_rate_by_segment(train: DataFrame, info: DataFrame) -> DataFrame:
    """Repeat-buyer rate of labelled pairs by age band and gender group."""
    profile = joins.one_profile_per_user(info)
    rows = valid_labels(train).join(profile, "user_id", "left")
    return (rows.select(F.coalesce(C.age_band("age_range"), F.lit(0)).cast("int").alias("band"),
                        C.gender_group("gender").alias("gender_group"), "label")
            .groupBy("band", "gender_group").agg(
                F.count(F.lit(1)).alias("pairs"),
                F.count_if(F.col("label") == 1).alias("repeaters"))
            .withColumn("repeat_rate", C.ratio("repeaters", "pairs")))


PAIR_FEATURES_SQL = """
WITH pairs AS (
  SELECT 'train' AS split, user_id, merchant_id, CAST(label AS INTEGER) AS label FROM train_pairs
  UNION ALL SELECT 'test', user_id, merchant_id, CAST(NULL AS INTEGER) FROM test_pairs),
prof AS (SELECT DISTINCT user_id, age_range, gender FROM user_info),
stats AS (
  SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS total_logs,
    CAST(count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_items,
    CAST(count(DISTINCT cat_id) + max(CASE WHEN cat_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_categories,
    CAST(count(DISTINCT time_stamp) + max(CASE WHEN time_stamp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS browse_days,
    CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
    CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS shopping_cart,
    CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS buy,
    CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourite
  FROM user_log GROUP BY user_id, seller_id)
SELECT p.split, p.user_id, p.merchant_id, p.label, f.age_range, f.gender,
       s.total_logs, s.browse_items, s.browse_categories, s.browse_days,
       s.click, s.shopping_cart, s.buy, s.favourite
FROM pairs p LEFT JOIN stats s ON p.user_id = s.user_id AND p.merchant_id = s.merchant_id
LEFT JOIN prof f ON p.user_id = f.user_id
"""

MAJORITY_CLASS_RATE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = 1) / count(*) END AS positive_rate,
  CASE WHEN count(*) > 0 THEN greatest(count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0)) / count(*) END AS majority_rate
FROM train_pairs WHERE label IN (0, 1)
"""

MERCHANT_REPEAT_RATE_SQL = """
SELECT merchant_id, CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeaters,
  count(*) FILTER (WHERE label = 1) / count(*) AS repeat_rate
FROM train_pairs WHERE label IN (0, 1) GROUP BY merchant_id
"""

REPEAT_RATE_BY_SEGMENT_SQL = """
WITH prof AS (SELECT DISTINCT user_id, age_range, gender FROM user_info),
rows_ AS (
  SELECT CAST(CASE WHEN f.age_range BETWEEN 1 AND 6 THEN f.age_range WHEN f.age_range IN (7, 8) THEN 7 ELSE 0 END AS INTEGER) AS band,
         CASE WHEN f.gender = 1 THEN 'male' WHEN f.gender = 0 THEN 'female' ELSE 'unknown' END AS gender_group,
         t.label
  FROM train_pairs t LEFT JOIN prof f USING (user_id) WHERE t.label IN (0, 1))
SELECT band, gender_group, CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeaters,
  count(*) FILTER (WHERE label = 1) / count(*) AS repeat_rate
FROM rows_ GROUP BY band, gender_group
"""

PROFILE_FILL_VALUES_SQL = """
WITH t AS (SELECT t.user_id, f.age_range, f.gender FROM train_pairs t
           LEFT JOIN (SELECT DISTINCT user_id, age_range, gender FROM user_info) f USING (user_id))
SELECT CAST(count(*) AS BIGINT) AS pairs, avg(age_range) AS age_mean, avg(gender) AS gender_mean,
  CAST(coalesce(floor(avg(age_range) + 0.5), 0) AS INTEGER) AS age_fill,
  CAST(CASE WHEN avg(gender) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS gender_fill
FROM t
"""

FEATURE_SUMMARY_BY_LABEL_SQL = FEATURE_SUMMARY_BY_LABEL_SQL.replace(
    "(PAIR_FEATURES)", "(" + PAIR_FEATURES_SQL + ")")


def repeat_rate_by_activity_decile(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Repeat-buyer rate of labelled pairs by decile of their total_logs.

    Decile boundaries are the 10%..90% quantiles of total_logs over labelled
    pairs with activity (``percentile_approx``, nine values); a pair falls in
    decile d (1..10) when d-1 boundaries lie below its total_logs. Pairs
    without activity form decile 0. Shows whether activity carries signal
    before any model is trained.
    """
    rows = valid_labels(train_features(features))
    bounds = (rows.where(F.col("total_logs").isNotNull())
              .agg(F.percentile_approx("total_logs", [i / 10 for i in range(1, 10)], accuracy)
                   .alias("bounds")))
    with_bounds = joins.attach_scalar(rows, bounds)
    decile = F.when(F.col("total_logs").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("bounds", lambda b: b < F.col("total_logs"))) + 1)
    return (with_bounds.select(decile.cast("int").alias("decile"), "total_logs", "label")
            .groupBy("decile").agg(
                F.min("total_logs").alias("min_total_logs"),
                F.max("total_logs").alias("max_total_logs"),
                F.count(F.lit(1)).alias("pairs"),
                F.count_if(F.col("label") == 1).alias("repeaters"))
            .withColumn("repeat_rate", C.ratio("repeaters", "pairs"))
            .orderBy("decile"))
