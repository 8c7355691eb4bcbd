"""Queries against DuckDB statements of the same results, over real tables."""

import pytest

from marketlens import jobs
from marketlens.models import prepare
from marketlens.plans import activity, demographics, features, history, loyalty, quality, rankings
from marketlens.plans import landing as landing_plans
from marketlens.sources import landing
from tests.helpers import duck, same_rows

CASES = [
    ("hottest_items", rankings.HOTTEST_ITEMS_SQL, True),
    ("popular_merchants_young", rankings.POPULAR_MERCHANTS_YOUNG_SQL, True),
    ("hottest_brands_sale_day", rankings.HOTTEST_BRANDS_SQL, True),
    ("young_active_cohort", rankings.YOUNG_ACTIVE_COHORT_SQL, False),
    ("daily_hottest_items", rankings.DAILY_HOTTEST_ITEMS_SQL, False),
    ("hottest_items_by_action", rankings.HOTTEST_ITEMS_BY_ACTION_SQL, False),
    ("popular_merchants_by_age_band", rankings.POPULAR_MERCHANTS_BY_AGE_BAND_SQL, False),
    ("popular_merchants_by_gender", rankings.POPULAR_MERCHANTS_BY_GENDER_SQL, False),
    ("young_share_by_merchant", rankings.YOUNG_SHARE_BY_MERCHANT_SQL, False),
    ("buyer_gender_share", demographics.BUYER_GENDER_SHARE_SQL, True),
    ("buyer_age_share", demographics.BUYER_AGE_SHARE_SQL, True),
    ("buyer_gender_share_by_day", demographics.BUYER_GENDER_SHARE_BY_DAY_SQL, False),
    ("buyer_age_share_by_day", demographics.BUYER_AGE_SHARE_BY_DAY_SQL, False),
    ("sale_day_buyers", demographics.SALE_DAY_BUYERS_SQL, False),
    ("buyer_profiles", demographics.BUYER_PROFILES_SQL, False),
    ("merchant_buyer_demographics", demographics.MERCHANT_BUYER_DEMOGRAPHICS_SQL, False),
    ("user_merchant_activity", activity.USER_MERCHANT_ACTIVITY_SQL, False),
    ("user_activity_profile", activity.USER_ACTIVITY_PROFILE_SQL, False),
    ("merchant_activity_profile", activity.MERCHANT_ACTIVITY_PROFILE_SQL, False),
    ("merchant_action_funnel", activity.MERCHANT_ACTION_FUNNEL_SQL, False),
    ("daily_action_counts", activity.DAILY_ACTION_COUNTS_SQL, False),
    ("sale_day_category_summary", activity.SALE_DAY_CATEGORY_SUMMARY_SQL, False),
    ("sale_day_item_lift", activity.SALE_DAY_ITEM_LIFT_SQL, False),
    ("merchant_daily_engagement", activity.MERCHANT_DAILY_ENGAGEMENT_SQL, False),
    ("category_conversion", activity.CATEGORY_CONVERSION_SQL, False),
    ("pair_features", features.PAIR_FEATURES_SQL, False),
    ("majority_class_rate", features.MAJORITY_CLASS_RATE_SQL, False),
    ("merchant_repeat_rate", features.MERCHANT_REPEAT_RATE_SQL, False),
    ("repeat_rate_by_segment", features.REPEAT_RATE_BY_SEGMENT_SQL, False),
    ("profile_fill_values", features.PROFILE_FILL_VALUES_SQL, False),
    ("feature_summary_by_label", features.FEATURE_SUMMARY_BY_LABEL_SQL, False),
    ("log_repeated_rows", quality.LOG_REPEATED_ROWS_SQL, False),
    ("profile_repeats", quality.PROFILE_REPEATS_SQL, False),
    ("log_column_profile", quality.LOG_COLUMN_PROFILE_SQL, True),
    ("pair_checks", quality.PAIR_CHECKS_SQL, True),
    ("parse_landing_log", landing.PARSE_LANDING_LOG_SQL, False),
    ("parse_landing_profiles", landing.PARSE_LANDING_PROFILES_SQL, False),
    ("parse_landing_pairs", landing.PARSE_LANDING_PAIRS_SQL, False),
    ("landing_line_audit", landing.LANDING_LINE_AUDIT_SQL, False),
    ("landing_hottest_items", landing.over_landing(rankings.HOTTEST_ITEMS_SQL), True),
    ("landing_popular_merchants_young", landing.over_landing(rankings.POPULAR_MERCHANTS_YOUNG_SQL), True),
    ("landing_popular_merchants_young_strict",
     landing.over_landing(rankings.POPULAR_MERCHANTS_YOUNG_SQL, strict=True), True),
    ("landing_buyer_gender_share", landing.over_landing(demographics.BUYER_GENDER_SHARE_SQL), True),
    ("landing_buyer_age_share", landing.over_landing(demographics.BUYER_AGE_SHARE_SQL), True),
    ("landing_buyer_age_share_strict",
     landing.over_landing(demographics.BUYER_AGE_SHARE_SQL, strict=True), True),
    ("landing_load_check", landing_plans.LANDING_LOAD_CHECK_SQL, False),
    ("repurchase_cohorts", loyalty.REPURCHASE_COHORTS_SQL, False),
    ("saved_item_conversion", loyalty.SAVED_ITEM_CONVERSION_SQL, False),
    ("related_merchants", loyalty.RELATED_MERCHANTS_SQL, False),
    ("features_before_first_purchase", history.FEATURES_BEFORE_FIRST_PURCHASE_SQL, False),
    ("time_to_return", history.TIME_TO_RETURN_SQL, False),
    ("holdout_assignment", prepare.HOLDOUT_ASSIGNMENT_SQL, False),
    ("cv_fold_assignment", prepare.CV_FOLD_ASSIGNMENT_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder_name, name, sql, ordered):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    expected = duck(folder).execute(sql).fetchall()
    assert same_rows(got, expected, ordered, tol=1e-9) is None
