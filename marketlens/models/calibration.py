"""Scores turned into probabilities that match how often buyers return.

A calibration is the rising function of the score with the least squared error
against the labels (isotonic regression). Labelled pairs are calibrated by
those of the other folds, so no pair's own label shapes its probability.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.models import forest, prepare
from marketlens.models.logistic import training_and_test

COLUMNS = ["split", "user_id", "merchant_id", "label", "fold", "score"]


def calibrate(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated`` to rows with a ``score``, learned from the ``score`` and ``label`` of others.

    Between neighbouring scores of those it is linear, beyond them constant.
    Equal scores are one point with their share of repeat buyers. Without
    labelled pairs it is null.
    """
    points = labelled.groupBy("score").agg(F.avg("label").alias("rate"), F.count("*").cast("double").alias("pairs"))
    if points.isEmpty():
        return rows.withColumn("calibrated", F.lit(None).cast("double"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="pairs",
                              predictionCol="calibrated").fit(points).transform(rows)


def calibrate_folds(train: DataFrame, test: DataFrame, folds: int = prepare.FOLDS) -> DataFrame:
    """Calibrate labelled pairs by the other folds and unlabelled ones by all."""
    parts = [calibrate(train.where(F.col("fold") == f), train.where(F.col("fold") != f)) for f in range(folds)]
    return reduce(DataFrame.unionByName, [*parts, calibrate(test, train)])


def calibrated_repeat_scores(features: DataFrame, trees: int = forest.DEFAULT_TREES) -> DataFrame:
    """Forest scores of all pairs with their calibrated probabilities.

    The forest for unlabelled pairs grows beside those of the folds.
    """
    train, test = training_and_test(features)
    with ThreadPoolExecutor(max_workers=1) as pool:
        of_all = pool.submit(forest.fit_forest, train, trees)
        scored = forest.out_of_fold_scores(train, trees).select(
            F.lit("train").alias("split"), "user_id", "merchant_id", "label", "fold", F.col("prob_1").alias("score"))
    new = forest.class_probabilities(of_all.result(), test).select(
        F.lit("test").alias("split"), "user_id", "merchant_id", F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("fold"), F.col("prob_1").alias("score"))
    return calibrate_folds(prepare.materialize(scored), prepare.materialize(new))


def reliability(calibrated: DataFrame, ranges: int = 20) -> DataFrame:
    """Per range of the score: labelled pairs, their mean score, mean calibrated probability and share of repeat buyers."""
    at = F.least(F.floor(F.col("score") * ranges), F.lit(ranges - 1))
    return (calibrated.where("label is not null").groupBy((at / ranges).alias("score_from"))
            .agg(F.count("*").alias("pairs"), F.avg("score").alias("mean_score"), F.avg("calibrated").alias("mean_calibrated"),
                 F.avg("label").alias("repeat_share")).orderBy("score_from"))
