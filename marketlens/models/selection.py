"""Choosing between the repeat-buyer models by cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import literal_rows
from marketlens.models import evaluation, forest, logistic, prepare


def _logistic_fold(fold: int, others: DataFrame, rows: DataFrame) -> DataFrame:
    return logistic.probability_of_one(logistic.fit_logistic(others), rows).select("label", "fold", "prob")


def select_model(features: DataFrame, trees: int = forest.DEFAULT_TREES) -> tuple[DataFrame, DataFrame]:
    """Compare logistic regression and forest on the same folds and apply the better one.

    Returns the comparison (model, pairs, mean_auc, chosen) and the chosen
    model's probability for every test pair, after fitting it again on all
    labelled pairs. Folds that lack a class are left out of the mean; logistic
    regression wins ties.
    """
    train, test = logistic.training_and_test(features)
    scores = {"logistic": prepare.out_of_fold(train, _logistic_fold),
              "forest": forest.out_of_fold_scores(train, trees).withColumnRenamed("prob_1", "prob")}
    pairs = {name: scored.count() for name, scored in scores.items()}
    mean_auc = {name: evaluation.auc(scored, "prob", groups=["fold"]).agg(F.avg("auc")).first()[0]
                for name, scored in scores.items()}
    better = None not in mean_auc.values() and mean_auc["forest"] > mean_auc["logistic"]
    chosen = "forest" if better else "logistic"
    comparison = literal_rows(features.sparkSession, ["model", "pairs", "mean_auc", "chosen"],
                              [(name, pairs[name], mean_auc[name], name == chosen) for name in scores])
    if better:
        predictions = forest.class_probabilities(forest.fit_forest(train, trees), test).withColumnRenamed("prob_1", "prob")
    else:
        predictions = logistic.probability_of_one(logistic.fit_logistic(train), test)
    return (comparison.withColumns({"pairs": F.col("pairs").cast("bigint"), "mean_auc": F.col("mean_auc").cast("double")}),
            predictions.select("user_id", "merchant_id", "prob"))
