"""Model preparation, solvers, votes and evaluation on small known cases."""

import threading

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.models import binned_forest, evaluation, logistic, prepare, sampled_trees


def scored(spark):
    # Invented labels and scores with one tied score shared by both classes.
    rows = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, score double")


def test_roc_points_with_a_tie(spark):
    pts = evaluation.roc_curve(scored(spark), "score").orderBy("point").collect()
    assert [(r.fpr, r.tpr) for r in pts] == [
        (0.0, 0.0), (0.0, 0.5), (0.25, 0.5), (0.5, 1.0), (0.75, 1.0), (1.0, 1.0)]
    assert pts[0].threshold is None and pts[3].threshold == 0.5


def test_auc_counts_ties_as_half(spark):
    a = evaluation.auc(scored(spark), "score").collect()[0]
    assert a.auc == pytest.approx(0.8125)
    assert (a.pairs, a.positives) == (6, 2)


def test_auc_matches_brute_force_on_random_scores(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400) * 20) / 20 + labels * 0.1
    df = spark.createDataFrame([(int(l), float(s)) for l, s in zip(labels, scores)],
                               "label int, score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))
    assert evaluation.auc(df, "score").collect()[0].auc == pytest.approx(brute)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert evaluation.auc(df, "score").collect()[0].auc is None


def test_mean_roc_interpolates_like_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for fold in range(3):
        for _ in range(60):
            label = int(rng.integers(0, 2))
            rows.append((fold, label, float(np.round(rng.random() * 10 + label * 3))))
    df = spark.createDataFrame(rows, "fold int, label int, score double")
    pts = evaluation.roc_points(df, "score", "label", ["fold"])
    curve = evaluation.mean_roc(pts, "fold").collect()
    grid = np.linspace(0, 1, 100)
    tprs = []
    for fold in range(3):
        p = sorted(((r.point, r.fpr, r.tpr) for r in pts.where(F.col("fold") == fold).collect()))
        fpr = [0.0] + [x[1] for x in p]
        tpr = [0.0] + [x[2] for x in p]
        tprs.append(np.interp(grid, fpr, tpr))
    expected = np.mean(tprs, axis=0)
    expected[0], expected[-1] = 0.0, 1.0
    got = np.array([r.mean_tpr for r in curve])
    assert np.allclose(got, expected, atol=1e-12)
    assert all(a <= b + 1e-15 for a, b in zip(got, got[1:]))


def test_gradient_descent_weights(spark):
    rows = [(1.0, 1.0, 2.0), (0.0, 2.0, 0.0), (1.0, 0.0, 3.0), (0.0, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, a double, b double")
    w = logistic.gradient_descent(df, report=(1, 2, 10, 100), cols=["a", "b"])
    assert w[1] == pytest.approx([-0.5, 0.5], abs=1e-4)
    assert w[2] == pytest.approx([-0.6710, 0.6827], abs=1e-4)
    assert w[10] == pytest.approx([-1.0796, 1.1714], abs=1e-4)
    assert w[100] == pytest.approx([-1.6824, 1.9821], abs=1e-4)


def test_splits_depend_only_on_the_pair(spark):
    keys = spark.range(20000).select((F.col("id") * 7919 + 13).alias("user_id"),
                                     (F.col("id") % 97).alias("merchant_id"),
                                     (F.col("id") % 17 == 0).cast("int").alias("label"))
    a = prepare.holdout_assignment(keys).where("subset = 'holdout'")
    b = prepare.holdout_assignment(keys.repartition(7).orderBy(F.rand(1))).where("subset = 'holdout'")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.count() / 20000
    assert 0.19 <= share <= 0.21
    folds = prepare.cv_fold_assignment(keys).groupBy("fold").count().collect()
    assert len(folds) == 5 and all(0.18 <= r["count"] / 20000 <= 0.22 for r in folds)


def _planted(spark, n=600, seed=11):
    # Invented pairs whose label depends on the buy count.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        buy = int(rng.integers(0, 6))
        label = int(rng.random() < (0.05 + 0.15 * buy))
        rows.append((i, 100 + i % 7, label, float(rng.integers(0, 9)), float(rng.integers(0, 3)),
                     float(buy * 3 + rng.integers(0, 5)), 2.0, 1.0, 2.0, 5.0, 0.0, float(buy), 1.0))
    cols = "user_id long, merchant_id long, label int, " + ", ".join(f"{c} double" for c in schemas.FEATURES)
    return spark.createDataFrame(rows, cols)


def test_equal_rows_are_counted_once_for_all_trees(spark):
    # Invented counts: a block with as many rows in few bins is drawn like single rows.
    shared = type("Shared", (), {"value": [(t, [], np.array([[0]])) for t in range(300)]})
    batch = pa.RecordBatch.from_pydict({"bins": [1, 32 + 2], "pairs": [1, 900], "task": pa.array([0, 0], pa.int32())})
    counts = np.stack([b["counts"][0].values.to_numpy() for b in binned_forest.counted(shared, 1, 5, 1)(iter([batch]))])
    assert counts[:, [1, 32 + 2]].sum() == counts.sum()
    assert counts[:, 1].mean() == pytest.approx(1, abs=0.25) and counts[:, 1].var() == pytest.approx(1, abs=0.4)
    assert counts[:, 34].mean() == pytest.approx(900, abs=8) and counts[:, 34].std() == pytest.approx(30, abs=5)


def test_rows_are_drawn_as_often_as_their_numbers_say():
    drawn = np.concatenate([np.random.default_rng(3).random(20_000), binned_forest.POISSON[:9], np.nextafter(binned_forest.POISSON[:9], 0), [0.0]])
    times = binned_forest.drawn_times(drawn)
    assert np.array_equal(times, (drawn[:, None] >= binned_forest.POISSON).sum(axis=1))
    assert times.mean() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("subset", [[0, 2, 4, 6, 8], list(range(10))])
def test_a_sampled_tree_predicts_like_spark_ml(spark, subset):
    # Invented pairs; one feature has more values than bins.
    rows = prepare.with_double_label(_planted(spark, n=900)).withColumn(schemas.FEATURES[2], F.pmod(F.xxhash64("user_id"), F.lit(200)).cast("double"))
    inputs = [schemas.FEATURES[i] for i in subset]
    assembled = prepare.assemble(rows, inputs=inputs)
    model = DecisionTreeClassifier(labelCol="label_d", maxDepth=30).fit(assembled)
    found = model.transform(assembled).select("label_d", *schemas.FEATURES, vector_to_array("probability")[1].alias("p")).toPandas()
    values = found[schemas.FEATURES].to_numpy()
    tree = sampled_trees.grow_tree(values, found["label_d"].to_numpy(), subset, 30)
    assert np.allclose(tree.probability_of_one(values), found["p"])
    assert len(tree.feature) == model.numNodes
    assert sampled_trees.grow_tree(values[:5], np.zeros(5), subset, 30).probability_of_one(values).max() == 0.0
