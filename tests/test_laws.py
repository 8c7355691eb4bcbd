"""Laws of the queries whose results SQL cannot state, on real tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.models import evaluation, logistic
from marketlens.plans import activity, features, rankings
from marketlens.sources.tables import read_test_pairs, read_user_log


@pytest.fixture(scope="module")
def pair_feats(spark, sf001):
    return jobs.pair_features_of(spark, sf001)


def test_approx_distinct_buyers_within_bounds(spark, sf001):
    log = read_user_log(spark, sf001)
    est = {r.seller_id: r.buyers_estimate
           for r in activity.approx_distinct_buyers_by_merchant(log).collect()}
    exact = {r.seller_id: r.n for r in log.where("action_type = 2 AND seller_id IS NOT NULL")
             .groupBy("seller_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= max(2, 0.1 * v) for k, v in exact.items())


def test_approx_quantiles_within_bounds(spark, sf001):
    log = read_user_log(spark, sf001)
    totals = np.array([r.total_logs for r in activity.user_merchant_activity(log).collect()])
    n = len(totals)
    got = activity.approx_pair_activity_quantiles(log).collect()
    values = [r.total_logs for r in got]
    assert values == sorted(values)
    for r in got:
        q, v = r.quantile, r.total_logs
        assert v in set(totals)
        assert (totals < v).sum() <= (q + 0.01) * n
        assert (totals <= v).sum() >= (q - 0.01) * n


def test_approx_hottest_items_within_bounds(spark, sf001):
    log = read_user_log(spark, sf001)
    exact_rows = (rankings.sale_day_engagements(log).where("item_id IS NOT NULL")
                  .groupBy("item_id").count().collect())
    exact = {r.item_id: r["count"] for r in exact_rows}
    n = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[99] if len(exact) >= 100 else 0
    got = rankings.approx_hottest_items(log).collect()
    returned = {r.item_id for r in got}
    for r in got:
        assert abs(r.actions_estimate - exact[r.item_id]) <= 0.001 * n
        assert exact[r.item_id] >= c - 0.002 * n
    assert all(k in returned for k, v in exact.items() if v > c + 0.002 * n)


def test_logistic_scores_follow_their_laws(spark, sf001, pair_feats):
    scored = logistic.score_logistic(pair_feats).collect()
    test = read_test_pairs(spark, sf001).collect()
    assert sorted((r.user_id, r.merchant_id) for r in scored) == \
        sorted((r.user_id, r.merchant_id) for r in test)
    assert all(0.0 <= r.prob <= 1.0 for r in scored)
    gd = logistic.logistic_gd_scores(pair_feats).collect()
    assert len(gd) == len(test) and all(0.0 <= r.prob <= 1.0 for r in gd)


def test_identical_features_get_identical_probability(spark, pair_feats):
    _, test = logistic.training_and_test(pair_feats)
    scored = logistic.score_logistic(pair_feats)
    joined = scored.join(test, ["user_id", "merchant_id"])
    spread = joined.groupBy(*schemas.FEATURES).agg((F.max("prob") - F.min("prob")).alias("d"))
    assert spread.agg(F.max("d")).collect()[0][0] == 0.0


def test_holdout_evaluation_is_consistent(spark, pair_feats):
    ev = logistic.evaluate_logistic(pair_feats).collect()[0]
    assert ev.accuracy + ev.error == pytest.approx(1.0)
    assert ev.accuracy >= ev.majority_rate - 0.01
    auc = logistic.logistic_holdout_auc(pair_feats).collect()[0]
    assert auc.accuracy == pytest.approx(ev.accuracy) and auc.holdout_rows == ev.holdout_rows
    assert auc.auc is None or 0.0 <= auc.auc <= 1.0


def test_model_inputs_are_complete(spark, pair_feats):
    rows = features.model_input_vectors(pair_feats).collect()
    assert len(rows) == pair_feats.count()
    assert all(len(r.features) == 10 and all(v is not None for v in r.features) for r in rows)


def test_roc_area_equals_feature_auc(spark, pair_feats):
    train = features.model_inputs(pair_feats).where("split = 'train'")
    curves = evaluation.roc_by_feature(train, schemas.FEATURES).collect()
    aucs = {r.feature: r.auc for r in evaluation.feature_auc(train, schemas.FEATURES).collect()}
    for name in schemas.FEATURES:
        pts = sorted((r.point, r.fpr, r.tpr) for r in curves if r.feature == name)
        area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
        assert area == pytest.approx(aucs[name])


def test_activity_deciles_cover_every_labelled_pair(spark, sf001, pair_feats):
    rows = features.repeat_rate_by_activity_decile(pair_feats).collect()
    train = pair_feats.where("split = 'train' AND label IN (0, 1)")
    assert sum(r.pairs for r in rows) == train.count()
    assert sum(r.repeaters for r in rows) == train.where("label = 1").count()
    deciles = [r.decile for r in rows if r.decile > 0]
    assert deciles == sorted(deciles) and all(1 <= d <= 10 for d in deciles)
    spans = [(r.min_total_logs, r.max_total_logs) for r in rows if r.decile > 0]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
