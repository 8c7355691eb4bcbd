"""The sale-day reports and pair features computed straight from landing text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.plans import demographics, features, rankings
from marketlens.sources import landing


def landing_tables(raw: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """The typed log and profile tables of a landing folder."""
    log = landing.as_user_log(landing.parse_log_lines(raw))
    info = landing.as_user_info(landing.parse_profile_lines(raw, strict=strict))
    return log, info


def landing_hottest_items(raw: DataFrame, **params) -> DataFrame:
    log, _ = landing_tables(raw)
    return rankings.hottest_items(log, **params)


def landing_popular_merchants_young(raw: DataFrame, strict: bool = False, **params) -> DataFrame:
    log, info = landing_tables(raw, strict)
    return rankings.popular_merchants_young(log, info, **params)


def landing_buyer_gender_share(raw: DataFrame, **params) -> DataFrame:
    log, info = landing_tables(raw)
    return demographics.buyer_gender_share(log, info, **params)


def landing_buyer_age_share(raw: DataFrame, strict: bool = False, **params) -> DataFrame:
    log, info = landing_tables(raw, strict)
    return demographics.buyer_age_share(log, info, **params)


def landing_pair_features(raw: DataFrame, check_profiles: bool = True) -> DataFrame:
    """Pair features from parsed pair, profile and log records; repeated pair
    records each give a row."""
    log, info = landing_tables(raw)
    pairs = landing.parse_pair_lines(raw).select("split", "user_id", "merchant_id", "label")
    return features.features_of(pairs, info, log, check_profiles)


def _load_check_sql(name: str, columns: str, landed: str) -> str:
    landed, stored = f"SELECT {columns} FROM ({landed})", f"SELECT {columns} FROM {name}"
    return f"""
SELECT '{name}' AS table_name, l AS landed, s AS stored, m AS matched, l - m AS landed_only, s - m AS stored_only
FROM (SELECT (SELECT count(*) FROM ({landed})) AS l, (SELECT count(*) FROM {name}) AS s,
             (SELECT count(*) FROM ({landed} INTERSECT ALL {stored})) AS m)"""


# DuckDB statement that compares loaded tables with landing files, used to test the Spark plan.
LANDING_LOAD_CHECK_SQL = " UNION ALL ".join([
    _load_check_sql("user_log", "user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type",
                    landing.PARSE_LANDING_LOG_SQL),
    _load_check_sql("user_info", "user_id, age_range, gender", landing.PARSE_LANDING_PROFILES_SQL),
    _load_check_sql("train_pairs", "user_id, merchant_id, label",
                    f"SELECT * FROM ({landing.PARSE_LANDING_PAIRS_SQL}) WHERE split = 'train'"),
    _load_check_sql("test_pairs", "user_id, merchant_id",
                    f"SELECT * FROM ({landing.PARSE_LANDING_PAIRS_SQL}) WHERE split = 'test'")])
