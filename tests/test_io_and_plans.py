"""Writers, readers and the shape of the physical plans."""

import os

import pytest

from marketlens import jobs, schemas
from marketlens.plans import features, rankings, reports
from marketlens.sources import tables, writers
from tests.fixture_tables import tables as small_tables


def test_feature_file_round_trip_keeps_nulls_and_zeros(spark, scratch):
    t = small_tables(spark)
    f = features.train_features(features.pair_features(
        t["train_pairs"], t["test_pairs"], t["user_info"], t["user_log"]))
    path = os.path.join(scratch, "features")
    writers.write_features(f, path)
    text = sorted(open(os.path.join(path, p)).read() for p in os.listdir(path) if p.endswith(".csv"))
    assert "4,60,1.0,4.0,0.0,null,null,null,null,null,null,null,null" in "".join(text)
    back = writers.read_features(spark, path)
    expected = f.drop("split")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_report_writer_fails_if_target_exists(spark, scratch):
    t = small_tables(spark)
    lines = reports.item_ranking_report_lines(t["user_log"]).withColumnRenamed("rank", "position")
    path = os.path.join(scratch, "items")
    writers.write_report(lines, path)
    files = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(files) == 1
    content = open(os.path.join(path, files[0]), encoding="utf-8").read().splitlines()
    assert content[0] == "rank 1: item_id=10, 添加购物⻋+购买+添加收藏夹=4"
    with pytest.raises(Exception):
        writers.write_report(lines, path)
    writers.write_report(lines, path, mode="overwrite")


def test_csv_tables_read_codes_written_as_decimals(spark, scratch):
    path = os.path.join(scratch, "info.csv")
    with open(path, "w") as fh:
        fh.write("user_id,age_range,gender\n1,3.0,\n2,,1\n")
    got = sorted(map(tuple, tables.read_csv_table(spark, path, "user_info").collect()))
    assert got == [(1, 3, None), (2, None, 1)]


def test_predictions_have_sixteen_decimals(spark, scratch):
    df = spark.createDataFrame([(1, 2, 0.25)], "user_id long, merchant_id long, prob double")
    path = os.path.join(scratch, "pred")
    writers.write_predictions(df, path)
    text = "".join(open(os.path.join(path, p)).read() for p in os.listdir(path) if p.startswith("part-"))
    assert text.strip() == "1,2,0.2500000000000000"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    plan = _plan(jobs.hottest_items(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_pair_features_scan_the_log_once(spark, sf001):
    df = jobs.pair_features(spark, sf001)
    plan = _plan(df)
    assert plan.count("user_log.parquet]") == 1


@pytest.mark.parametrize("name", ["merchant_activity_profile", "log_column_profile", "buyer_gender_share_by_day",
                                  "buyer_age_share_by_day", "repurchase_cohorts", "saved_item_conversion",
                                  "related_merchants"])
def test_log_is_scanned_once(spark, sf001, name):
    assert _plan(getattr(jobs, name)(spark, sf001)).count("user_log.parquet]") == 1


@pytest.mark.parametrize("name", ["feature_auc", "roc_by_feature"])
def test_curves_do_not_build_the_features_again(spark, sf001, name):
    assert "user_log.parquet]" not in _plan(getattr(jobs, name)(spark, sf001))


def test_scans_push_filters_and_prune_columns(spark, sf001):
    df = rankings.hottest_items(tables.read_user_log(spark, sf001))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111)" in plan
    assert "ReadSchema: struct<item_id:bigint,time_stamp:string,action_type:int>" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
DATAFRAME_QUERIES = [
    "hottest_items", "popular_merchants_young", "buyer_gender_share", "buyer_age_share",
    "pair_features", "hottest_brands_sale_day", "daily_hottest_items", "hottest_items_by_action",
    "popular_merchants_by_age_band", "popular_merchants_by_gender", "young_active_cohort",
    "young_share_by_merchant", "buyer_gender_share_by_day", "buyer_age_share_by_day",
    "sale_day_buyers", "buyer_profiles", "merchant_buyer_demographics", "user_merchant_activity",
    "user_activity_profile", "merchant_activity_profile", "merchant_action_funnel",
    "daily_action_counts", "sale_day_category_summary", "sale_day_item_lift",
    "profile_fill_values", "model_input_vectors", "feature_summary_by_label",
    "majority_class_rate", "merchant_repeat_rate", "repeat_rate_by_segment",
    "log_column_profile", "log_repeated_rows", "profile_repeats", "pair_checks",
    "item_ranking_report_lines", "sale_day_reports", "parse_landing_log", "landing_line_audit",
    "landing_pair_features", "approx_distinct_buyers_by_merchant", "approx_pair_activity_quantiles",
    "merchant_daily_engagement", "category_conversion",
]


@pytest.mark.parametrize("name", DATAFRAME_QUERIES)
def test_no_python_in_dataframe_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_young_merchant_ranking_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.popular_merchants_young(spark, sf001))


def test_per_group_rankings_limit_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.daily_hottest_items(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_saving_features_computes_them_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    columns = ["split string", "user_id bigint", "merchant_id bigint", "label int", "age_range int", "gender int",
               *[f"{c} bigint" for c in schemas.COUNT_FEATURES]]
    rows = [(split, user, 7, 1 if split == "train" else None, 3, None, *[user] * len(schemas.COUNT_FEATURES))
            for split, user in (("train", 1), ("train", 2), ("test", 3))]
    features = spark.createDataFrame(rows, ", ".join(columns)).mapInArrow(counted, ", ".join(columns))
    writers.write_feature_folder(features, f"{scratch}/features")
    assert seen.value == len(rows)
    saved = writers.read_feature_folder(spark, f"{scratch}/features").select(*features.columns)
    assert sorted(map(tuple, saved.collect()), key=lambda r: r[1]) == rows
