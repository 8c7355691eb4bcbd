"""Declared schemas and the codes used across the marketplace tables."""

from __future__ import annotations

from pyspark.sql import types as T

USER_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("action_type", T.IntegerType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "raw_lines": RAW_LINES,
}

LOG_COLUMNS = [f.name for f in USER_LOG.fields]

# The sale day, as the log's four-digit month-day text.
SALE_DAY = "1111"

# Action codes of the log.
CLICK, CART, BUY, FAVOURITE = 0, 1, 2, 3
ENGAGEMENTS = (CART, BUY, FAVOURITE)
ACTION_COLUMNS = ("click", "shopping_cart", "buy", "favourite")

# Age codes counted as "under 30".
YOUNG_AGES = (1, 2, 3)

# Age bands of the demographic reports: band number, its label, and the
# age codes it covers (codes 7 and 8 both mean 50 or older).
AGE_BANDS = [
    (1, "<18", (1,)),
    (2, "[18, 24]", (2,)),
    (3, "[25, 29]", (3,)),
    (4, "[30, 34]", (4,)),
    (5, "[35, 39]", (5,)),
    (6, "[40, 49]", (6,)),
    (7, "≥50", (7, 8)),
]

# Gender codes with a known gender, in report order (male first).
GENDERS = [(1, "male"), (0, "female")]

# The ten model features, in vector order.
FEATURES = [
    "age_range", "gender", "total_logs", "browse_items", "browse_categories",
    "browse_days", "click", "shopping_cart", "buy", "favourite",
]
COUNT_FEATURES = FEATURES[2:]
