"""Logistic regression on pair features.

Two trainers are offered. ``fit_logistic`` uses Spark ML's L-BFGS solver
with no penalty and no feature scaling. ``gradient_descent`` is plain
full-batch gradient descent (zero start, no intercept, step 1/sqrt(t),
relative tolerance 0.001): each iteration is one distributed
aggregation of the gradient over the cached rows, and only the ten weights
travel to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.columns import literal_rows
from marketlens.models import evaluation, prepare
from marketlens.operators.joins import attach_scalar
from marketlens.plans import features as feats
from marketlens.session import scoped_conf


def fit_logistic(train: DataFrame, max_iter: int = 100) -> LogisticRegressionModel:
    """Binary logistic regression, no penalty, no standardisation."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, family="binomial")
    rows = prepare.compact(prepare.with_double_label(prepare.assemble(train)))
    try:
        return lr.fit(rows)
    finally:
        rows.unpersist()


def probability_of_one(model, df: DataFrame, out: str = "prob", inputs: list[str] = schemas.FEATURES) -> DataFrame:
    """Score rows with the model's probability of label 1."""
    scored = model.transform(prepare.assemble(df, inputs=inputs))
    p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return scored.withColumn(out, p).drop("features", "rawPrediction", "probability", "prediction")


def training_and_test(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filled training and test rows; fills come from training rows only."""
    filled = prepare.materialize(feats.model_inputs(features))
    return (filled.where(F.col("split") == "train"), filled.where(F.col("split") == "test"))


def score_logistic(features: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit on every training pair and give each test pair its probability of label 1."""
    train, test = training_and_test(features)
    model = fit_logistic(train, max_iter)
    return probability_of_one(model, test).select("user_id", "merchant_id", "prob")


def holdout_split(features: DataFrame, seed: int = prepare.DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Filled training rows split into the fitting set and the hold-out set."""
    train, _ = training_and_test(features)
    flagged = train.withColumn("holdout", prepare.holdout_flag(seed))
    return flagged.where(~F.col("holdout")), flagged.where(F.col("holdout"))


def holdout_scores(features: DataFrame, max_iter: int = 100,
                   seed: int = prepare.DEFAULT_SEED) -> DataFrame:
    """Hold-out pairs with label, probability and predicted label (prob > 0.5)."""
    fit_rows, holdout = holdout_split(features, seed)
    model = fit_logistic(fit_rows, max_iter)
    scored = probability_of_one(model, holdout)
    return scored.withColumn("prediction", (F.col("prob") > 0.5).cast("int"))


def evaluate_logistic(features: DataFrame, max_iter: int = 100,
                      seed: int = prepare.DEFAULT_SEED) -> DataFrame:
    """Hold-out accuracy, error and majority-class rate."""
    scored = holdout_scores(features, max_iter, seed)
    return (scored.agg(F.count(F.lit(1)).alias("holdout_rows"),
                       F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       F.avg((F.col("label") == 0).cast("double")).alias("majority_rate"))
            .select("holdout_rows", "accuracy", (1.0 - F.col("accuracy")).alias("error"),
                    "majority_rate"))


def logistic_holdout_auc(features: DataFrame, max_iter: int = 100,
                         seed: int = prepare.DEFAULT_SEED) -> DataFrame:
    """AUC and accuracy of the hold-out scores."""
    scored = holdout_scores(features, max_iter, seed).cache()
    area = evaluation.auc(scored, "prob", "label")
    acc = scored.agg(F.count(F.lit(1)).alias("holdout_rows"),
                     F.count_if(F.col("label") == 1).alias("pos_rows"),
                     F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return (attach_scalar(acc, area.select("auc"))
            .select("holdout_rows", F.col("pos_rows").alias("positives"), "auc", "accuracy"))


def margin(weights: Sequence[float], cols: Sequence[str] = schemas.FEATURES) -> Column:
    """w · x as a column expression."""
    expr = F.lit(0.0)
    for w, c in zip(weights, cols):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _descend(local_gradient, n_rows: int, iterations: int, tolerance: float,
             wanted: list[int], dim: int) -> dict[int, list[float]]:
    """The update loop, given a function returning the summed gradient of all rows."""
    w = np.zeros(dim)
    out: dict[int, list[float]] = {}
    converged = n_rows == 0
    for t in range(1, max(max(wanted), iterations) + 1):
        if not converged:
            new = w - (local_gradient(w) / n_rows) / math.sqrt(t)
            if t >= 2:
                converged = np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0)
            w = new
        if t in wanted:
            out[t] = [float(v) for v in w]
    return out


def gradient_descent(rows: DataFrame, iterations: int = 100, tolerance: float = 0.001,
                     report: Iterable[int] = (1, 3, 10, 100),
                     cols: Sequence[str] = schemas.FEATURES, label: str = "label") -> dict[int, list[float]]:
    """Full-batch gradient descent for logistic regression without intercept.

    Iteration t sets w <- w - mean((sigmoid(w.x) - y) x) / sqrt(t). From the
    second iteration on it stops when |w_t - w_{t-1}| < tolerance *
    max(|w_t|, 1); later reported iterations keep the final weights.
    Returns the weights after each reported iteration count.
    """
    wanted = sorted(set(report))
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in cols],
                       F.col(label).cast("double").alias("y"))
    return _gradient_descent_by_aggregates(data, iterations, tolerance, wanted, cols)


def _gradient_descent_by_aggregates(data: DataFrame, iterations: int, tolerance: float,
                                    wanted: list[int], cols: Sequence[str]) -> dict[int, list[float]]:
    data = prepare.compact(data)
    n_rows = data.count()
    # Each step is a small global aggregate over cached rows; adaptive
    # re-planning would only add latency to it.
    try:
        with scoped_conf(data.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            def gradient(w: np.ndarray) -> np.ndarray:
                sums = data.selectExpr(*gradient_sql(list(w), cols)).collect()[0]
                return np.array([0.0 if v is None else v for v in sums]) * n_rows
            return _descend(gradient, n_rows, iterations, tolerance, wanted, len(cols))
    finally:
        data.unpersist()


def gradient_sql(weights: Sequence[float], cols: Sequence[str]) -> list[str]:
    """SQL aggregates of mean((sigmoid(w.x) - y) x_j), one per feature.

    Built as text so one call plans the whole step; weights are double
    literals written with full precision.
    """
    z = " + ".join(f"({float(w)!r}D * `{c}`)" for w, c in zip(weights, cols))
    err = f"(1.0D / (1.0D + exp(-({z}))) - y)"
    return [f"avg({err} * `{c}`) AS `{c}`" for c in cols]


def gd_weights_frame(spark, weights: dict[int, list[float]],
                     cols: Sequence[str] = schemas.FEATURES) -> DataFrame:
    """Weights as rows: iterations, position, feature, weight."""
    rows = [(n, i + 1, c, float(w[i])) for n, w in sorted(weights.items()) for i, c in enumerate(cols)]
    return literal_rows(spark, ["iterations", "position", "feature", "weight"], rows)


def logistic_gd_weights(features: DataFrame, report: Iterable[int] = (1, 3, 10, 100)) -> DataFrame:
    train, _ = training_and_test(features)
    return gd_weights_frame(features.sparkSession, gradient_descent(train, report=report))


def logistic_gd_scores(features: DataFrame, iterations: int = 100) -> DataFrame:
    """Each test pair's probability under the gradient-descent weights."""
    train, test = training_and_test(features)
    w = gradient_descent(train, iterations=iterations, report=(iterations,))[iterations]
    return test.select("user_id", "merchant_id", sigmoid(margin(w)).alias("prob"))
