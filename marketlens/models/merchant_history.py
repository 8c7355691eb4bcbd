"""Repeat-buyer scores that also know how often a merchant's other new buyers came back.

A merchant's history is made of labels, so a pair must never meet its own: its
history, and that of the pairs its model is fitted on, leaves out the pair's fold.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.columns import literal_rows
from marketlens.models import evaluation, prepare
from marketlens.models.logistic import probability_of_one, training_and_test
from marketlens.operators import joins

HISTORY = ["merchant_rate", "merchant_size"]
# A merchant's rate counts like that of so many average pairs until it has more of its own.
PRIOR_PAIRS = 20.0


def _by_fold(folds: int) -> list[Column]:
    """Pairs and repeat buyers of each fold, as two arrays."""
    at = [F.col("fold") == f for f in range(folds)]
    return [F.array(*[F.count_if(f) for f in at]).alias("pairs"), F.array(*[F.count_if(f & (F.col("label") == 1)) for f in at]).alias("repeats")]


def _without(counts: Column, folds: Column) -> Column:
    return F.aggregate(F.transform(counts, lambda n, fold: F.when(F.array_contains(folds, fold), 0).otherwise(n)),
                       F.lit(0).cast("bigint"), lambda a, n: a + n)


class MerchantHistory:
    """Pairs and repeat buyers of every merchant in each fold of the labelled pairs."""

    def __init__(self, train: DataFrame, folds: int):
        self.merchants = prepare.materialize(train.groupBy("merchant_id").agg(*_by_fold(folds)))
        self.all = train.agg(*_by_fold(folds)).select(F.struct("pairs", "repeats").alias("everywhere"))

    def attach(self, rows: DataFrame, left_out: Column) -> DataFrame:
        """Rows with their merchant's history in all folds but those of the array ``left_out``."""
        none = F.array().cast("array<bigint>")
        known = joins.attach_scalar(rows.join(self.merchants, "merchant_id", "left"), self.all)
        known = known.withColumns({"merchant_pairs": _without(F.coalesce("pairs", none), left_out),
                                   "merchant_repeats": _without(F.coalesce("repeats", none), left_out)})
        usual = _without(F.col("everywhere.repeats"), left_out) / F.greatest(_without(F.col("everywhere.pairs"), left_out), F.lit(1))
        return known.withColumns({
            "merchant_rate": (F.col("merchant_repeats") + PRIOR_PAIRS * usual) / (F.col("merchant_pairs") + PRIOR_PAIRS),
            "merchant_size": F.log1p("merchant_pairs")}).drop("pairs", "repeats", "everywhere")


def _fit(rows: DataFrame, inputs: list[str]):
    rows = prepare.compact(prepare.with_double_label(prepare.assemble(rows, inputs=inputs)))
    try:
        return LogisticRegression(featuresCol="features", labelCol="label_d", family="binomial").fit(rows)
    finally:
        rows.unpersist()


def score_with_merchant_history(features: DataFrame, folds: int = prepare.FOLDS, seed: int = prepare.DEFAULT_SEED,
                                with_history: bool = True) -> DataFrame:
    """The probability of label 1 for every labelled and unlabelled pair, from features and merchant history.

    Labelled pairs are scored by a model fitted on the other folds, with the
    merchant's pairs in those (``merchant_pairs``, ``merchant_repeats``);
    unlabelled ones by all. Without ``with_history`` the model sees the ten features alone.
    """
    inputs = [*schemas.FEATURES, *(HISTORY if with_history else [])]
    train, test = training_and_test(features)
    history = MerchantHistory(train.withColumn("fold", prepare.fold_of(seed, folds)), folds)
    columns = ["user_id", "merchant_id", "label", "fold", "merchant_pairs", "merchant_repeats", "prob"]

    def score_fold(fold: int, others: DataFrame, rows: DataFrame) -> DataFrame:
        model = _fit(history.attach(others, F.array(F.lit(fold), F.col("fold"))), inputs)
        return probability_of_one(model, history.attach(rows, F.array(F.lit(fold))), inputs=inputs).select(*columns)

    known = prepare.out_of_fold(train, score_fold, folds, seed)
    model = _fit(history.attach(train.withColumn("fold", prepare.fold_of(seed, folds)), F.array("fold")), inputs)
    new = history.attach(test.withColumns({"label": F.lit(None).cast("int"), "fold": F.lit(None).cast("int")}), F.array().cast("array<int>"))
    new = probability_of_one(model, new, inputs=inputs).select(*columns)
    return (known.withColumn("split", F.lit("train")).unionByName(new.withColumn("split", F.lit("test")))
            .select("split", *columns))


def compare_with_features_alone(features: DataFrame, scored: DataFrame) -> DataFrame:
    """How well the scores rank labelled pairs, with and without merchant history: model, mean_auc over the folds."""
    alone = score_with_merchant_history(features, with_history=False)
    found = [(name, evaluation.auc(rows.where("split = 'train'"), "prob", groups=["fold"]).agg(F.avg("auc")).first()[0])
             for name, rows in (("with merchant history", scored), ("features alone", alone))]
    return literal_rows(features.sparkSession, ["model", "mean_auc"], found)
