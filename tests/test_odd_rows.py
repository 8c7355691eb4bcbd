"""Malformed text, conflicting profiles, empty tables and reordered training rows."""

import pytest
from pyspark.errors import PySparkException

from marketlens import schemas
from marketlens.models import evaluation
from marketlens.plans import demographics, quality
from marketlens.sources import landing


def test_malformed_days_count_as_invalid(spark):
    # Made-up rows: only the first day is valid.
    days = ["1111", "abcd", "ab", "", "1111\n", "1331", "0230", None]
    log = spark.createDataFrame([(1, 1, 1, 1, 1, d, 0) for d in days], schemas.USER_LOG)
    rows = {r.column_name: r for r in quality.log_column_profile(log).collect()}
    assert (rows["time_stamp"].invalid, rows["time_stamp"].nulls) == (6, 1)


def test_lines_lose_one_trailing_carriage_return(spark):
    lines = ["a\r", "a\r\r", "a\rb", "a"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    assert [r[0] for r in df.orderBy("i").select(landing.clean_line("line")).collect()] == ["a", "a\r", "a\rb", "a"]


def test_empty_tables_keep_their_fixed_rows(spark):
    log, info = spark.createDataFrame([], schemas.USER_LOG), spark.createDataFrame([], schemas.USER_INFO)
    pairs = spark.createDataFrame([], "user_id bigint, merchant_id bigint, label int")
    assert [tuple(r) for r in quality.log_column_profile(log).collect()] == [(c, 0, 0, 0, 0) for c in schemas.LOG_COLUMNS]
    checks = quality.pair_checks(pairs, pairs.drop("label"), info, log).collect()
    assert [(r.table_name, r.rows) for r in checks] == [("train_pairs", 0), ("test_pairs", 0)]
    none = spark.createDataFrame([], "label int, a double, b double")
    assert [(r.feature, r.auc) for r in evaluation.feature_auc(none, ["a", "b"]).collect()] == [("a", None), ("b", None)]


def test_conflicting_profiles_are_rejected(spark):
    log = spark.createDataFrame([(1, 1, 1, 1, 1, schemas.SALE_DAY, schemas.BUY)], schemas.USER_LOG)
    info = spark.createDataFrame([(1, 2, 0), (1, 2, 1)], schemas.USER_INFO)
    for query in (demographics.buyer_gender_share, demographics.merchant_buyer_demographics):
        with pytest.raises(PySparkException, match="conflicting profile"):
            query(log, info).collect()
