"""Typed records from the landing folder's comma-separated text lines.

Input is one row per text line: (file_name, line_no, line). Lines are routed
by file-name prefix, one trailing carriage return is dropped, and the line is
split at every comma without quoting (trailing empty fields are kept, so a
profile such as ``123,3,`` has three fields). Every check is a built-in
column expression, so parsing is a single narrow projection per line with no
shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.session import scratch_path

LOG_PREFIX = "user_log_"
PROFILE_PREFIX = "user_info_"
TRAIN_PREFIX = "train_pairs_"
TEST_PREFIX = "test_pairs_"

# A four-digit month-day stamp, kept as text with its leading zero.
DAY_PATTERN = r"^[0-9]{4}\z"


def clean_line(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    text = C.col(line)
    return F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", "")).otherwise(text)


def _fields(df: DataFrame) -> DataFrame:
    """Add the cleaned text and its fields, computed once per line.

    The fields are produced by a one-element generator: a filter on them
    cannot be pushed below it, so the optimizer does not copy the split
    into each of the twenty field checks.
    """
    once = F.struct(F.split("text", ",", -1).alias("f"))
    return df.withColumn("text", clean_line("line")).select(*df.columns, "text", F.inline(F.array(once)))


def _f(i: int) -> Column:
    return F.get(F.col("f"), i)


def _opt_long(i: int) -> Column:
    return C.parse_long(_f(i))


def _opt_int(i: int) -> Column:
    return C.parse_int(_f(i))


def _ok_long(i: int) -> Column:
    return C.empty_or(_f(i), C.parse_long(_f(i)).isNotNull())


def _ok_int(i: int) -> Column:
    return C.empty_or(_f(i), C.parse_int(_f(i)).isNotNull())


def _of(raw: DataFrame, prefix: str) -> DataFrame:
    return raw.where(F.col("file_name").startswith(prefix))


def log_record_check() -> Column:
    """True when a split line is a valid seven-field log record."""
    return ((F.size("f") == 7) & C.parse_long(_f(0)).isNotNull()
            & _ok_long(1) & _ok_long(2) & _ok_long(3) & _ok_long(4)
            & C.empty_or(_f(5), _f(5).rlike(DAY_PATTERN)) & _ok_int(6))


def profile_record_check() -> Column:
    """True when a split line is a valid three-field profile record."""
    return (F.size("f") == 3) & C.parse_long(_f(0)).isNotNull() & _ok_int(1) & _ok_int(2)


def pair_record_check(labelled: bool) -> Column:
    """True when a split line is a valid pair record."""
    ok = (F.size("f") == 3) & C.parse_long(_f(0)).isNotNull() & C.parse_long(_f(1)).isNotNull()
    if labelled:
        ok = ok & F.coalesce(C.parse_int(_f(2)).isin(0, 1), F.lit(False))
    return ok


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """Valid log records of ``user_log_*`` files, typed."""
    rows = _fields(_of(raw, LOG_PREFIX))
    return rows.where(log_record_check()).select(
        "file_name", "line_no",
        C.parse_long(_f(0)).alias("user_id"),
        _opt_long(1).alias("item_id"), _opt_long(2).alias("cat_id"),
        _opt_long(3).alias("seller_id"), _opt_long(4).alias("brand_id"),
        F.when(_f(5) == "", F.lit(None).cast("string")).otherwise(_f(5)).alias("time_stamp"),
        _opt_int(6).alias("action_type"))


def parse_profile_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Valid profile records of ``user_info_*`` files, typed.

    With ``strict``, a line whose last field is empty is discarded, as a
    reader that drops trailing empty fields would do.
    """
    rows = _fields(_of(raw, PROFILE_PREFIX)).where(profile_record_check())
    if strict:
        rows = rows.where(~F.col("text").endswith(","))
    return rows.select("file_name", "line_no",
                       C.parse_long(_f(0)).alias("user_id"),
                       _opt_int(1).alias("age_range"), _opt_int(2).alias("gender"))


def parse_pair_lines(raw: DataFrame) -> DataFrame:
    """Valid pair records of ``train_pairs_*`` (labelled) and ``test_pairs_*`` files."""
    train = _fields(_of(raw, TRAIN_PREFIX)).where(pair_record_check(True)).select(
        F.lit("train").alias("split"), "file_name", "line_no",
        C.parse_long(_f(0)).alias("user_id"), C.parse_long(_f(1)).alias("merchant_id"),
        C.parse_int(_f(2)).alias("label"))
    test = _fields(_of(raw, TEST_PREFIX)).where(pair_record_check(False)).select(
        F.lit("test").alias("split"), "file_name", "line_no",
        C.parse_long(_f(0)).alias("user_id"), C.parse_long(_f(1)).alias("merchant_id"),
        F.lit(None).cast("int").alias("label"))
    return train.unionByName(test)


def classify_lines(raw: DataFrame) -> DataFrame:
    """Each line with its cleaned text and whether it is blank or a record."""
    name = F.col("file_name")
    record = (F.when(name.startswith(LOG_PREFIX), log_record_check())
              .when(name.startswith(PROFILE_PREFIX), profile_record_check())
              .when(name.startswith(TRAIN_PREFIX), pair_record_check(True))
              .when(name.startswith(TEST_PREFIX), pair_record_check(False))
              .otherwise(F.lit(False)))
    return (_fields(raw)
            .select("file_name", "line_no", "line", "text",
                    (F.col("text") == "").alias("blank"),
                    F.coalesce(record, F.lit(False)).alias("record")))


def text_key(text: str | Column = "text") -> Column:
    """Sixteen bytes that stand for a line's text."""
    return F.unhex(F.md5(C.col(text)))


def tally_lines(classified: DataFrame) -> DataFrame:
    """Equal lines of a file counted together, and whether line 1 is among them.

    Lines are spread by their text, so one large file is counted by many tasks.
    """
    return classified.groupBy("file_name", text_key().alias("text_key")).agg(
        F.count("*").alias("lines"), F.count_if("blank").alias("blank"), F.count_if("record").alias("records"),
        F.max(F.col("line_no") == 1).alias("is_first"))


def audit_tallies(tallies: DataFrame) -> DataFrame:
    """Per file: lines, headers (equal to line 1), blank lines, records and rejected lines.

    Tallies of several batches may be given together.
    """
    texts = tallies.groupBy("file_name", "text_key").agg(
        *[F.sum(c).alias(c) for c in ("lines", "blank", "records")], F.max("is_first").alias("is_first"))
    return (texts.groupBy("file_name").agg(
                F.sum("lines").alias("lines"),
                F.sum(F.when(F.col("is_first"), F.col("lines")).otherwise(0)).alias("headers"),
                F.sum("blank").alias("blank"), F.sum("records").alias("records"))
            .withColumn("rejected", F.col("lines") - F.col("headers") - F.col("blank") - F.col("records")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected lines that are neither blank nor a header, with file and line number."""
    lines = classify_lines(raw)
    headers = lines.where(F.col("line_no") == 1).select("file_name", "text")
    return (lines.where(~F.col("record") & ~F.col("blank")).join(headers, ["file_name", "text"], "left_anti")
            .select("file_name", "line_no", "line"))


def line_audit(raw: DataFrame) -> DataFrame:
    """Per file: lines, headers, blank lines, accepted records and rejected lines."""
    return audit_tallies(tally_lines(classify_lines(raw)))


def as_user_log(records: DataFrame) -> DataFrame:
    return records.select("user_id", "item_id", "cat_id", "seller_id", "brand_id",
                          "time_stamp", "action_type")


def as_user_info(records: DataFrame) -> DataFrame:
    return records.select("user_id", "age_range", "gender")


# DuckDB statements of the same parsing rules, used to test the Spark plans.
_SPLIT_SQL = """
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM raw_lines"""

_INT_SQL = "(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL)"


def _int_ok_sql(x: str, t: str = "BIGINT") -> str:
    return _INT_SQL.format(x=x, t=t)


def _opt_ok_sql(x: str, t: str = "BIGINT") -> str:
    return f"({x} = '' OR {_int_ok_sql(x, t)})"


def _opt_val_sql(x: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN {x} = '' THEN NULL ELSE TRY_CAST({x} AS {t}) END"


PARSE_LANDING_LOG_SQL = f"""
WITH s AS ({_SPLIT_SQL} WHERE starts_with(file_name, 'user_log_'))
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id,
  {_opt_val_sql('f[2]')} AS item_id, {_opt_val_sql('f[3]')} AS cat_id,
  {_opt_val_sql('f[4]')} AS seller_id, {_opt_val_sql('f[5]')} AS brand_id,
  CASE WHEN f[6] = '' THEN NULL ELSE f[6] END AS time_stamp,
  {_opt_val_sql('f[7]', 'INTEGER')} AS action_type
FROM s WHERE len(f) = 7 AND {_int_ok_sql('f[1]')}
  AND {_opt_ok_sql('f[2]')} AND {_opt_ok_sql('f[3]')} AND {_opt_ok_sql('f[4]')} AND {_opt_ok_sql('f[5]')}
  AND (f[6] = '' OR regexp_full_match(f[6], '[0-9]{{4}}')) AND {_opt_ok_sql('f[7]', 'INTEGER')}
"""

PARSE_LANDING_PROFILES_SQL = f"""
WITH s AS ({_SPLIT_SQL} WHERE starts_with(file_name, 'user_info_'))
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id,
  {_opt_val_sql('f[2]', 'INTEGER')} AS age_range, {_opt_val_sql('f[3]', 'INTEGER')} AS gender
FROM s WHERE len(f) = 3 AND {_int_ok_sql('f[1]')}
  AND {_opt_ok_sql('f[2]', 'INTEGER')} AND {_opt_ok_sql('f[3]', 'INTEGER')}
"""

PARSE_LANDING_PAIRS_SQL = f"""
WITH s AS ({_SPLIT_SQL})
SELECT 'train' AS split, file_name, line_no, CAST(f[1] AS BIGINT) AS user_id,
  CAST(f[2] AS BIGINT) AS merchant_id, CAST(f[3] AS INTEGER) AS label
FROM s WHERE starts_with(file_name, 'train_pairs_') AND len(f) = 3
  AND {_int_ok_sql('f[1]')} AND {_int_ok_sql('f[2]')}
  AND {_int_ok_sql('f[3]', 'INTEGER')} AND TRY_CAST(f[3] AS INTEGER) IN (0, 1)
UNION ALL
SELECT 'test', file_name, line_no, CAST(f[1] AS BIGINT), CAST(f[2] AS BIGINT), CAST(NULL AS INTEGER)
FROM s WHERE starts_with(file_name, 'test_pairs_') AND len(f) = 3
  AND {_int_ok_sql('f[1]')} AND {_int_ok_sql('f[2]')}
"""

LANDING_LINE_AUDIT_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
firsts AS (SELECT file_name, text AS first_text FROM s WHERE line_no = 1),
recs AS (SELECT file_name, line_no FROM ({PARSE_LANDING_LOG_SQL})
         UNION ALL SELECT file_name, line_no FROM ({PARSE_LANDING_PROFILES_SQL})
         UNION ALL SELECT file_name, line_no FROM ({PARSE_LANDING_PAIRS_SQL})),
flagged AS (
  SELECT s.file_name, coalesce(s.text = fi.first_text, false) AS header, s.text = '' AS blank,
         r.line_no IS NOT NULL AS record
  FROM s LEFT JOIN firsts fi USING (file_name)
  LEFT JOIN recs r ON r.file_name = s.file_name AND r.line_no = s.line_no)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE header) AS BIGINT) AS headers,
  CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE record) AS BIGINT) AS records,
  CAST(count(*) - count(*) FILTER (WHERE header) - count(*) FILTER (WHERE blank)
       - count(*) FILTER (WHERE record) AS BIGINT) AS rejected
FROM flagged GROUP BY file_name
"""


def over_landing(sql: str, strict: bool = False) -> str:
    """Rewrite a query over user_log and user_info to read parsed landing records."""
    profiles = PARSE_LANDING_PROFILES_SQL
    if strict:
        profiles = f"SELECT * FROM ({profiles}) p WHERE (file_name, line_no) NOT IN " \
                   f"(SELECT (file_name, line_no) FROM raw_lines " \
                   f"WHERE ends_with(regexp_replace(line, '\\r$', ''), ','))"
    return (f"WITH user_log AS (SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, "
            f"action_type FROM ({PARSE_LANDING_LOG_SQL})), "
            f"user_info AS (SELECT user_id, age_range, gender FROM ({profiles})) "
            f"SELECT * FROM ({sql})")


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of landing files: (file_name, line_no, line).

    Only a line feed ends a line. Large files are split between tasks, so
    lines carry no number.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def _in_table_order(rows: DataFrame) -> DataFrame:
    """Put every line's fields ``f`` into the order of its table's columns.

    A line that names all columns of the log or of the profiles is a header
    and rules its whole file; files without one have the table's own order.
    Headers stay among the lines, as names pass no check for records.
    """
    tables = [schemas.LOG_COLUMNS, schemas.USER_INFO.fieldNames()]
    named = F.transform("f", F.trim)
    # Sorting the fields takes long, so only lines that name the user column are looked at closely.
    is_header = F.col("line").contains("user_id") & reduce(
        or_, [F.array_sort(named) == F.array(*map(F.lit, sorted(names))) for names in tables])
    # One row for each file with a header. The driver lists all files anyway, so this fits into memory.
    headers = rows.where(is_header).groupBy("path").agg(F.min(named).alias("header"))
    places = [F.array(*[(F.array_position("header", F.lit(name)) - 1).cast("int") for name in names]) for names in tables]
    headers = headers.select("path", F.when(F.size("header") == len(tables[0]), places[0]).otherwise(places[1]).alias("places"))
    sizes = [len(names) for names in tables]
    lines = (rows.join(F.broadcast(headers), "path", "left")
             .where(F.when(F.col("places").isNull(), F.size("f").isin(sizes)).otherwise(F.size("f") == F.size("places"))))
    moved = [F.array(*[F.get("f", F.get("places", F.lit(i))) for i in range(n)]) for n in sizes]
    return lines.select("text", F.when(F.col("places").isNull(), F.col("f"))
                        .when(F.size("f") == sizes[0], moved[0]).otherwise(moved[1]).alias("f"))


def read_mixed(spark: SparkSession, path: str, drop_incomplete: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read a folder of text files that hold log and profile lines, whatever the files' names.

    Where a file has a header, its names tell the table and the order of the
    columns. Elsewhere a line of seven fields is a log row and one of three a
    profile. Other lines are dropped.

    With ``drop_incomplete``, trailing empty fields are removed before
    counting, as a reader that drops them would do, so a profile such as
    ``123,3,`` no longer has three fields and is dropped.
    Returns (log, info) with the declared schemas. The lines are parsed once,
    into a new folder under the shared checkpoint folder, because reports read
    both tables several times.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    if drop_incomplete:
        lines = lines.withColumn("line", F.regexp_replace(clean_line("line"), ",+$", ""))
    rows = _in_table_order(_fields(lines))
    codes = F.size("f") == len(schemas.USER_INFO)
    path = scratch_path(spark, "mixed-lines")
    rows.select(
        log_record_check().alias("in_log"), profile_record_check().alias("in_info"),
        C.parse_long(_f(0)).alias("user_id"),
        _opt_long(1).alias("item_id"), _opt_long(2).alias("cat_id"),
        _opt_long(3).alias("seller_id"), _opt_long(4).alias("brand_id"),
        F.when(_f(5) == "", F.lit(None).cast("string")).otherwise(_f(5)).alias("time_stamp"),
        _opt_int(6).alias("action_type"),
        F.when(codes, _opt_int(1)).alias("age_range"), F.when(codes, _opt_int(2)).alias("gender")).write.parquet(path)
    parsed = spark.read.parquet(path)
    return as_user_log(parsed.where("in_log")), as_user_info(parsed.where("in_info"))
