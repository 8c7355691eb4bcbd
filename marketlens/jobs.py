"""Queries over a folder of marketplace tables.

Each function takes a session and the folder holding the Parquet tables
(``user_log``, ``user_info``, ``train_pairs``, ``test_pairs``, ``raw_lines``)
and returns the query's DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.models import calibration, evaluation, forest, logistic, merchant_history, prepare, recommend, selection
from marketlens.plans import (activity, day_ranges, demographics, features, groups, history, landing, loyalty, patterns, quality,
                              rankings, reports)
from marketlens.session import scratch_path
from marketlens.sources import landing as landing_source
from marketlens.sources import user_store, writers
from marketlens.streaming import io as stream_io
from marketlens.streaming import jobs as streams
from marketlens.sources.tables import (read_raw_lines, read_test_pairs, read_train_pairs,
                                       read_user_info, read_user_log)


def _log(spark, folder):
    return read_user_log(spark, folder)


def _log_info(spark, folder):
    return read_user_log(spark, folder), read_user_info(spark, folder)


def pair_features_of(spark: SparkSession, folder: str) -> DataFrame:
    return features.pair_features(read_train_pairs(spark, folder), read_test_pairs(spark, folder),
                                  read_user_info(spark, folder), read_user_log(spark, folder))


# Rankings
def hottest_items(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.hottest_items(_log(spark, folder))


def popular_merchants_young(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.popular_merchants_young(*_log_info(spark, folder))


def hottest_brands_sale_day(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.hottest_brands(_log(spark, folder))


def daily_hottest_items(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.daily_hottest_items(_log(spark, folder))


def hottest_items_by_action(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.hottest_items_by_action(_log(spark, folder))


def popular_merchants_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.popular_merchants_by_age_band(*_log_info(spark, folder))


def popular_merchants_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.popular_merchants_by_gender(*_log_info(spark, folder))


def young_active_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.young_active_cohort(*_log_info(spark, folder))


def young_share_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.young_share_by_merchant(*_log_info(spark, folder))


# Demographics
def buyer_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.buyer_gender_share(*_log_info(spark, folder))


def buyer_age_share(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.buyer_age_share(*_log_info(spark, folder))


def buyer_gender_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.buyer_gender_share_by_day(*_log_info(spark, folder))


def buyer_age_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.buyer_age_share_by_day(*_log_info(spark, folder))


def sale_day_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.sale_day_buyers(_log(spark, folder))


def buyer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.buyer_profiles(*_log_info(spark, folder))


def merchant_buyer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.merchant_buyer_demographics(*_log_info(spark, folder))


# Activity
def user_merchant_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_merchant_activity(_log(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_profile(_log(spark, folder))


def merchant_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.merchant_activity_profile(_log(spark, folder))


def merchant_action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return activity.merchant_action_funnel(_log(spark, folder))


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_action_counts(_log(spark, folder))


def sale_day_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.sale_day_category_summary(_log(spark, folder))


def sale_day_item_lift(spark: SparkSession, folder: str) -> DataFrame:
    return activity.sale_day_item_lift(_log(spark, folder))


# Features and labels
def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    return pair_features_of(spark, folder)


def profile_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    return features.profile_fill_values(features.train_features(pair_features_of(spark, folder)))


def model_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return features.model_input_vectors(pair_features_of(spark, folder))


def feature_summary_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_summary_by_label(pair_features_of(spark, folder))


def majority_class_rate(spark: SparkSession, folder: str) -> DataFrame:
    return features.majority_class_rate(read_train_pairs(spark, folder))


def merchant_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return features.merchant_repeat_rate(read_train_pairs(spark, folder))


def repeat_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return features.repeat_rate_by_segment(read_train_pairs(spark, folder),
                                           read_user_info(spark, folder))


# Data checks
def log_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.log_column_profile(_log(spark, folder))


def log_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.log_repeated_rows(_log(spark, folder))


def profile_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_repeats(read_user_info(spark, folder))


def pair_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pair_checks(read_train_pairs(spark, folder), read_test_pairs(spark, folder),
                               read_user_info(spark, folder), read_user_log(spark, folder))


def landed_and_stored(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each table's records in the landing lines and its stored rows."""
    raw = read_raw_lines(spark, folder)
    log, info = landing.landing_tables(raw)
    pairs = landing_source.parse_pair_lines(raw)
    return {
        "user_log": (log, read_user_log(spark, folder)),
        "user_info": (info, read_user_info(spark, folder)),
        "train_pairs": (pairs.where("split = 'train'").select("user_id", "merchant_id", "label"),
                        read_train_pairs(spark, folder)),
        "test_pairs": (pairs.where("split = 'test'").select("user_id", "merchant_id"), read_test_pairs(spark, folder)),
    }


def landing_load_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_check(landed_and_stored(spark, folder))


# Report lines
def item_ranking_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.item_ranking_report_lines(_log(spark, folder))


def merchant_ranking_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_ranking_report_lines(*_log_info(spark, folder))


def gender_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_report_lines(*_log_info(spark, folder))


def age_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_report_lines(*_log_info(spark, folder))


def sale_day_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.union_reports(reports.sale_day_reports(*_log_info(spark, folder)))


# Landing folder
def parse_landing_log(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.parse_log_lines(read_raw_lines(spark, folder))


def parse_landing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.parse_profile_lines(read_raw_lines(spark, folder))


def parse_landing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.parse_pair_lines(read_raw_lines(spark, folder))


def landing_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.line_audit(read_raw_lines(spark, folder))


def landing_hottest_items(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_hottest_items(read_raw_lines(spark, folder))


def landing_popular_merchants_young(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_popular_merchants_young(read_raw_lines(spark, folder))


def landing_popular_merchants_young_strict(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_popular_merchants_young(read_raw_lines(spark, folder), strict=True)


def landing_buyer_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_buyer_gender_share(read_raw_lines(spark, folder))


def landing_buyer_age_share(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_buyer_age_share(read_raw_lines(spark, folder))


def landing_buyer_age_share_strict(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_buyer_age_share(read_raw_lines(spark, folder), strict=True)


def landing_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_pair_features(read_raw_lines(spark, folder))


# Models
def _filled_train(spark, folder):
    # Fill values, curves and areas all read the features, which take a scan of the log.
    return features.model_inputs(prepare.materialize(features.train_features(pair_features_of(spark, folder))))


def holdout_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.holdout_assignment(read_train_pairs(spark, folder))


def cv_fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.cv_fold_assignment(read_train_pairs(spark, folder))


def evaluate_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.evaluate_logistic(pair_features_of(spark, folder))


def score_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.score_logistic(pair_features_of(spark, folder))


def logistic_holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.logistic_holdout_auc(pair_features_of(spark, folder))


def logistic_gd_weights(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.logistic_gd_weights(pair_features_of(spark, folder))


def logistic_gd_scores(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.logistic_gd_scores(pair_features_of(spark, folder))


def score_forest(spark: SparkSession, folder: str) -> DataFrame:
    return forest.score_forest(pair_features_of(spark, folder))


def forest_hard_vote(spark: SparkSession, folder: str) -> DataFrame:
    return forest.forest_hard_vote(pair_features_of(spark, folder))


def forest_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    return forest.cv_scores(pair_features_of(spark, folder))


def forest_cv_fold_auc(spark: SparkSession, folder: str) -> DataFrame:
    return forest.cv_fold_auc(forest.cv_scores(pair_features_of(spark, folder)))


def forest_cv_mean_roc(spark: SparkSession, folder: str) -> DataFrame:
    return forest.cv_mean_roc(forest.cv_scores(pair_features_of(spark, folder)))


def roc_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_by_feature(_filled_train(spark, folder), schemas.FEATURES)


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.feature_auc(_filled_train(spark, folder), schemas.FEATURES)


def feature_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "train-features")
    writers.write_features(features.train_features(pair_features_of(spark, folder)), path)
    return writers.read_features(spark, path)


def landing_score_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.score_logistic(landing.landing_pair_features(read_raw_lines(spark, folder)))


def select_repeat_buyer_model(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison of the models; the better one's predictions go to a new shared folder."""
    comparison, predictions = selection.select_model(pair_features_of(spark, folder))
    writers.write_predictions(predictions, scratch_path(spark, "predictions"))
    return comparison


def calibrated_repeat_scores(spark: SparkSession, folder: str) -> DataFrame:
    return calibration.calibrated_repeat_scores(pair_features_of(spark, folder))


def score_with_merchant_history(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_history.score_with_merchant_history(pair_features_of(spark, folder))


def recommend_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommend_merchants(_log(spark, folder))


# The log in a lasting store
def log_stored_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a new store with the days before the sale, add all other rows, and read everything back."""
    path = scratch_path(spark, "log-by-user")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    user_store.open_store(spark, path, table)
    log = _log(spark, folder)
    early = F.coalesce(F.col("time_stamp") < schemas.SALE_DAY, F.lit(False))
    user_store.add_delivery(log.where(early), table, "before-sale")
    user_store.add_delivery(log.where(~early), table, "sale")
    return user_store.read_log(spark, table)


# How buyers come back
def repurchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.repurchase_cohorts(_log(spark, folder))


def saved_item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.saved_item_conversion(_log(spark, folder))


def related_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.related_merchants(_log(spark, folder))


def time_to_return(spark: SparkSession, folder: str) -> DataFrame:
    return history.time_to_return(_log(spark, folder))


def features_before_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return history.features_before_first_purchase(read_train_pairs(spark, folder), read_test_pairs(spark, folder),
                                                  read_user_info(spark, folder), read_user_log(spark, folder))


# What happens together or leads to a purchase
def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.items_bought_together(_log(spark, folder))


def paths_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.paths_to_purchase(_log(spark, folder))


def merchant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return groups.merchant_groups(_log(spark, folder))


# Approximate aggregates
def buyers_by_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every day in a new store, then answer all ranges from it."""
    store = scratch_path(spark, "daily-buyers")
    day_ranges.add_days(_log(spark, folder), store)
    return day_ranges.buyers_by_range(day_ranges.read_days(spark, store))


def approx_distinct_buyers_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_distinct_buyers_by_merchant(_log(spark, folder))


def approx_pair_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_pair_activity_quantiles(_log(spark, folder))


def approx_hottest_items(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.approx_hottest_items(_log(spark, folder))


# Streams: each runs over everything present in the folder, then returns
# what it published. Checkpoints and outputs go to a fresh folder under the
# shared checkpoint folder.
def _stream_run(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"stream-{name}")


def stream_hottest_items(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "hottest-items")
    log = stream_io.table_stream(spark, folder, "user_log")
    stream_io.run_available(lambda: streams.start_hottest_items(log, f"{run}/out", f"{run}/checkpoint"))
    return stream_io.read_latest(spark, f"{run}/out")


def stream_popular_merchants_young(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "popular-merchants-young")
    log = stream_io.table_stream(spark, folder, "user_log")
    info = read_user_info(spark, folder)
    stream_io.run_available(lambda: streams.start_popular_merchants_young(
        log, info, f"{run}/out", f"{run}/checkpoint"))
    return stream_io.read_latest(spark, f"{run}/out")


def stream_daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "daily-action-counts")
    log = stream_io.table_stream(spark, folder, "user_log")
    q1, q2 = streams.start_daily_action_counts(log, f"{run}/out", f"{run}/checkpoint")
    stream_io.run_available(lambda: q1)
    stream_io.run_available(lambda: q2)
    return streams.read_daily_action_counts(spark, f"{run}/out")


def stream_pair_activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "pair-activity")
    log = stream_io.table_stream(spark, folder, "user_log")
    stream_io.run_available(lambda: streams.start_pair_activity_upsert(
        log, f"{run}/table", f"{run}/checkpoint"))
    return streams.read_pair_table(spark, f"{run}/table")


def stream_buyer_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "buyer-gender-share")
    log = stream_io.table_stream(spark, folder, "user_log")
    info = read_user_info(spark, folder)
    stream_io.run_available(lambda: streams.start_buyer_gender_share(
        log, info, f"{run}/out", f"{run}/checkpoint"))
    return streams.read_buyer_gender_share(spark, f"{run}/out")


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = _stream_run(spark, "landing-ingest")
    raw = stream_io.table_stream(spark, folder, "raw_lines")
    stream_io.run_available(lambda: streams.start_landing_ingest(raw, f"{run}/tables", f"{run}/checkpoint"))
    return streams.read_landing_audit(spark, f"{run}/tables")


def score_forest_per_tree_sampling(spark: SparkSession, folder: str) -> DataFrame:
    return forest.score_forest_per_tree_sampling(pair_features_of(spark, folder))


def merchant_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return activity.merchant_daily_engagement(_log(spark, folder))


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return activity.category_conversion(_log(spark, folder))


def repeat_rate_by_activity_decile(spark: SparkSession, folder: str) -> DataFrame:
    return features.repeat_rate_by_activity_decile(pair_features_of(spark, folder))
