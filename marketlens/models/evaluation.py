"""Exact ROC curves and AUC that scale with the number of distinct scores.

A naive ROC needs a running sum over all distinct scores in one window,
which puts a whole fold (or feature) into one task. Here scores are first
counted per distinct value, then grouped into monotone buckets: running
sums are taken within each bucket (one task per bucket) and each bucket's
offset comes from a small per-bucket aggregate. The result is exact.

AUC is the probability that a random positive scores above a random
negative, ties counting half; it equals the trapezoid area under the ROC
curve and is computed as sum over scores of neg(s) · (tp_above(s) + pos(s)/2)
divided by P·N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import int_div, literal_rows
from marketlens.operators.joins import attach_scalar

# Buckets per unit of log1p(|score|); score ranges of any size map to a
# bounded number of buckets.
BUCKETS_PER_UNIT = 4096


def score_bucket(score: Column) -> Column:
    """A bucket number that never decreases as the score grows."""
    return F.floor(F.signum(score) * F.log1p(F.abs(score)) * BUCKETS_PER_UNIT).cast("bigint")


def score_counts(scored: DataFrame, score: str, label: str = "label",
                 groups: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per group and distinct non-null score."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    return rows.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def roc_points(scored: DataFrame, score: str, label: str = "label",
               groups: Sequence[str] = ()) -> DataFrame:
    """One ROC point per group and distinct score, highest score first.

    Columns: groups, point (1-based position of the score from the top),
    threshold, pos, neg (at that score), tp and fp (at or above it), P, N,
    tpr and fpr (null when a class is absent). Point 0 is not included.
    """
    g = list(groups)
    counts = score_counts(scored, score, label, g).withColumn("bucket", score_bucket(F.col("score")))
    per_bucket = counts.groupBy(*g, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_n"))
    above = Window.partitionBy(*g).orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_n").over(above), F.lit(0)).alias("o_n"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"))
    inside = Window.partitionBy(*g, "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pts = (counts.join(offsets, [*g, "bucket"], "inner")
           .select(*g, F.col("score").alias("threshold"), "pos", "neg", "P", "N",
                   (F.col("o_n") + F.row_number().over(
                       Window.partitionBy(*g, "bucket").orderBy(F.col("score").desc())))
                   .cast("int").alias("point"),
                   (F.col("o_pos") + F.sum("pos").over(inside)).alias("tp"),
                   (F.col("o_neg") + F.sum("neg").over(inside)).alias("fp")))
    return pts.select(*g, "point", "threshold", "pos", "neg", "tp", "fp", "P", "N",
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("tp") / F.col("P")).alias("tpr"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("fp") / F.col("N")).alias("fpr"))


def roc_curve(scored: DataFrame, score: str, label: str = "label",
              groups: Sequence[str] = ()) -> DataFrame:
    """ROC points with point 0 at (0, 0) and a null threshold prepended."""
    g = list(groups)
    pts = roc_points(scored, score, label, g)
    starts = (pts.groupBy(*g).agg(F.first("P").alias("P"), F.first("N").alias("N"))
              .select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr")))
    return starts.unionByName(
        pts.select(*g, "point", F.col("threshold").cast("double").alias("threshold"), "fpr", "tpr"))


def auc(scored: DataFrame, score: str, label: str = "label",
        groups: Sequence[str] = ()) -> DataFrame:
    """AUC per group (null when a class is absent), with pairs and positives."""
    g = list(groups)
    pts = roc_points(scored, score, label, g)
    return (pts.groupBy(*g).agg(
                F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("area"),
                F.first("P").alias("positives"), F.first("N").alias("negatives"))
            .select(*g, (F.col("positives") + F.col("negatives")).alias("pairs"), "positives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("area") / (F.col("positives") * F.col("negatives"))).alias("auc")))


def mean_roc(points: DataFrame, fold: str = "fold", fold_aucs: DataFrame | None = None,
             n_points: int = 100) -> DataFrame:
    """Average fold ROC curves at fpr = i/(n_points-1) and summarise their spread.

    Each curve is interpolated linearly between its last point with
    fpr <= x and its first point with fpr > x. Points are first reduced to
    the grid cell they fall in (exact integer arithmetic), so the work per
    fold is bounded by the grid size, not by the number of scores.
    """
    last = n_points - 1
    pts = points.where(F.col("N") > 0).select(fold, "tp", "fp", "P", "N", "tpr", "fpr")
    # Point 0 of each fold lies at (0, 0).
    zeros = (points.where(F.col("N") > 0).groupBy(fold).agg(F.first("P").alias("P"), F.first("N").alias("N"))
             .select(fold, F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                     "P", "N", F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr")))
    pts = pts.unionByName(zeros)
    cell = int_div(F.col("fp") * last + F.col("N") - 1, F.col("N"))
    cells = pts.groupBy(fold, cell.alias("i")).agg(
        F.max(F.struct("fpr", "tpr")).alias("hi"), F.min(F.struct("fpr", "tpr")).alias("lo"))
    grid = (pts.select(fold).distinct()
            .select(fold, F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i")))
    upto = Window.partitionBy(fold).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(fold).orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    x = F.col("i") / F.lit(float(last))
    per_fold = (grid.join(cells, [fold, "i"], "left")
                .select(fold, "i", F.max("hi").over(upto).alias("left"),
                        F.min("lo").over(after).alias("right")))
    x0, y0 = F.col("left.fpr"), F.col("left.tpr")
    x1, y1 = F.col("right.fpr"), F.col("right.tpr")
    interp = F.when(F.col("right").isNull() | (x1 == x0), y0).otherwise(
        y0 + (y1 - y0) * (x - x0) / (x1 - x0))
    curve = (per_fold.select("i", interp.alias("tpr"))
             .groupBy("i").agg(F.avg("tpr").alias("mean_tpr"))
             .select("i", F.when(F.col("i") == 0, 0.0).when(F.col("i") == last, 1.0)
                     .otherwise(F.col("mean_tpr")).alias("mean_tpr")))
    w = Window.orderBy("i")
    curve = curve.withColumn("fpr", F.col("i") / F.lit(float(last)))
    area = curve.select(((F.col("fpr") - F.lag("fpr").over(w))
                         * (F.col("mean_tpr") + F.lag("mean_tpr").over(w)) / 2.0).alias("a")) \
        .agg(F.sum("a").alias("mean_auc"))
    if fold_aucs is not None:
        spread = fold_aucs.agg(F.coalesce(F.stddev_pop("auc"), F.lit(0.0)).alias("s"))
    else:
        spread = curve.agg(F.lit(0.0).alias("s"))
    out = attach_scalar(attach_scalar(curve, area), spread)
    return out.select(
        F.col("i").cast("int").alias("point"), "fpr", "mean_tpr",
        F.greatest(F.lit(0.0), F.col("mean_tpr") - F.col("s")).alias("lower"),
        F.least(F.lit(1.0), F.col("mean_tpr") + F.col("s")).alias("upper"),
        "mean_auc").orderBy("point")


def stack_features(rows: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """One (position, feature, value, label) row per input row and feature."""
    return rows.select(label, F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                 F.col(c).cast("double").alias("value"))
        for i, c in enumerate(cols)])))


def roc_by_feature(rows: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """The ROC curve of each feature used on its own as a score."""
    stacked = stack_features(rows, cols, label)
    return roc_curve(stacked, "value", label, ["feature"]).select(
        "feature", F.col("point").cast("int"), "threshold", "fpr", "tpr")


def feature_auc(rows: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """The AUC of each feature used on its own as a score."""
    stacked = stack_features(rows, cols, label)
    positions = literal_rows(rows.sparkSession, ["position", "feature"], [(i, c) for i, c in enumerate(cols, start=1)])
    area = auc(stacked, "value", label, ["feature"])
    return (positions.join(area, "feature", "left")
            .select(F.col("position").cast("int"), "feature", "auc").orderBy("position"))
