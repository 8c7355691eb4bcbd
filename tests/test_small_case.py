"""Exact results on the small invented marketplace."""

from marketlens.models import logistic
from marketlens.plans import demographics, features, rankings, reports
from tests.fixture_tables import tables


def test_hottest_items_counts_repeats_and_breaks_ties_by_key(spark):
    t = tables(spark)
    got = [(r.rank, r.item_id, r.actions) for r in rankings.hottest_items(t["user_log"]).collect()]
    assert got == [(1, 10, 4), (2, 11, 2), (3, 12, 2), (4, 13, 2), (5, 14, 1), (6, 15, 1)]


def test_popular_merchants_young_keeps_blank_gender_profile(spark):
    t = tables(spark)
    dup_info = t["user_info"].unionByName(t["user_info"])
    got = [(r.seller_id, r.actions)
           for r in rankings.popular_merchants_young(t["user_log"], dup_info).collect()]
    assert got == [(50, 4), (60, 2)]


def test_gender_share(spark):
    t = tables(spark)
    got = [tuple(r) for r in demographics.buyer_gender_share(t["user_log"], t["user_info"]).collect()]
    assert got == [(1, "male", 2, 40.0), (0, "female", 3, 60.0)]


def test_age_share_has_empty_bands_and_merges_oldest_codes(spark):
    t = tables(spark)
    got = [tuple(r) for r in demographics.buyer_age_share(t["user_log"], t["user_info"]).collect()]
    assert [r[2] for r in got] == [1, 1, 1, 1, 0, 0, 2]
    assert [r[3] for r in got] == [16.67, 16.67, 16.67, 16.67, 0.0, 0.0, 33.33]
    assert got[6][1] == "≥50"


def test_share_is_null_without_buyers(spark):
    t = tables(spark)
    got = demographics.buyer_gender_share(t["user_log"], t["user_info"], day="0101").collect()
    assert [(r.buyers, r.pct) for r in got] == [(0, None), (0, None)]


def test_pair_features_match_the_written_feature_rows(spark):
    t = tables(spark)
    f = features.pair_features(t["train_pairs"], t["test_pairs"], t["user_info"], t["user_log"])
    got = sorted(tuple(r)[1:] for r in f.where("split = 'train'").collect())
    assert got == sorted([
        (1, 50, 1, 1, 1, 4, 2, 3, 2, 1, 0, 2, 1),
        (2, 60, 0, 2, 0, 1, 1, 1, 1, 0, 0, 1, 0),
        (3, 60, 0, 3, None, 1, 1, 1, 1, 0, 0, 1, 0),
        (4, 60, 1, 4, 0, None, None, None, None, None, None, None, None),
        (8, 70, 0, None, None, 1, 1, 1, 1, 0, 0, 1, 0),
        (99, 70, 0, None, None, 1, 1, 1, 1, 0, 0, 1, 0),
    ])


def test_fill_values_round_half_up(spark):
    t = tables(spark)
    f = features.pair_features(t["train_pairs"], t["test_pairs"], t["user_info"], t["user_log"])
    r = features.profile_fill_values(features.train_features(f)).collect()[0]
    assert (r.pairs, r.age_mean, r.age_fill, r.gender_fill) == (6, 2.5, 3, 0)
    assert abs(r.gender_mean - 1 / 3) < 1e-12


def test_report_lines_are_exact(spark):
    t = tables(spark)
    items = reports.item_ranking_report_lines(t["user_log"]).collect()
    assert items[0].line == "rank 1: item_id=10, 添加购物⻋+购买+添加收藏夹=4"
    gender = reports.gender_report_lines(t["user_log"], t["user_info"]).collect()
    assert [r.line for r in gender] == ["购买了商品的男性人数：2，比例：40.00%",
                                        "购买了商品的女性人数：3，比例：60.00%"]
    empty = reports.gender_report_lines(t["user_log"], t["user_info"], day="0101").collect()
    assert empty[0].line.endswith("比例：NaN%")
    age = reports.age_report_lines(t["user_log"], t["user_info"]).collect()
    assert age[6].line == "年龄区间为≥50的人数：2，比例：33.33%"


def test_conflicting_profiles_fail_the_feature_job(spark):
    import pytest
    t = tables(spark)
    bad = t["user_info"].unionByName(spark.createDataFrame([(1, 5, 0)], t["user_info"].schema))
    with pytest.raises(Exception, match="conflicting profile rows for user 1"):
        features.pair_features(t["train_pairs"], t["test_pairs"], bad, t["user_log"]).collect()
    with pytest.raises(Exception, match="conflicting profile rows for user 1"):
        demographics.buyer_profiles(t["user_log"], bad).collect()
    with pytest.raises(demographics.ConflictingProfiles):
        demographics.require_consistent_profiles(bad)
    # Identical copies are fine.
    dup = t["user_info"].unionByName(t["user_info"])
    assert demographics.buyer_profiles(t["user_log"], dup).count() == 8


def test_filled_inputs_use_training_means(spark):
    t = tables(spark)
    f = features.pair_features(t["train_pairs"], t["test_pairs"], t["user_info"], t["user_log"])
    train, _ = logistic.training_and_test(f)
    rows = {r.user_id: r for r in train.collect()}
    assert rows[8].age_range == 3.0 and rows[8].gender == 0.0
    assert rows[4].total_logs == 0.0


def test_gender_fill_by_mode(spark):
    t = tables(spark)
    f = features.pair_features(t["train_pairs"], t["test_pairs"], t["user_info"], t["user_log"])
    r = features.profile_fill_values(features.train_features(f), gender_strategy="mode").collect()[0]
    assert r.gender_fill == 0
