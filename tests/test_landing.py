"""Parsing of landing lines, including dirty ones."""

from marketlens import schemas
from marketlens.plans import landing as landing_plans
from marketlens.plans import quality
from marketlens.sources import landing
from marketlens.streaming import jobs as streams

# Invented landing lines: headers, a repeated header, blanks, junk, a carriage
# return, a truncated line, a surplus comma, bad codes and a trailing empty field.
LINES = [
    ("user_info_000.csv", 1, "user_id,age_range,gender"),
    ("user_info_000.csv", 2, "1,2,0"),
    ("user_info_000.csv", 3, "2,3,"),
    ("user_info_000.csv", 4, "3,,"),
    ("user_info_000.csv", 5, ""),
    ("user_info_000.csv", 6, "user_id,age_range,gender"),
    ("user_info_000.csv", 7, "4,x,1"),
    ("user_info_000.csv", 8, "5,99999999999,1"),
    ("user_log_000_00.csv", 1, "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
    ("user_log_000_00.csv", 2, "1,10,100,50,7,1111,2\r"),
    ("user_log_000_00.csv", 3, "2,11,101,50,,1111,1"),
    ("user_log_000_00.csv", 4, "2,11,101,50,7,1111"),
    ("user_log_000_00.csv", 5, "2,11,101,50,7,1111,1,"),
    ("user_log_000_00.csv", 6, "3,12,100,60,8,111,2"),
    ("user_log_000_00.csv", 7, "3,12,100,60,8,0511,"),
    ("user_log_000_00.csv", 8, "-4,12,100,60,8,1111,3"),
    ("user_log_000_00.csv", 9, " 5,12,100,60,8,1111,3"),
    ("user_log_000_00.csv", 10, "#~junk~#" * 50),
    ("user_log_000_00.csv", 11, "\r"),
    ("train_pairs_000.csv", 1, "user_id,merchant_id,label"),
    ("train_pairs_000.csv", 2, "1,50,1"),
    ("train_pairs_000.csv", 3, "2,50,2"),
    ("train_pairs_000.csv", 4, "2,50,0"),
    ("test_pairs_000.csv", 1, "user_id,merchant_id,prob"),
    ("test_pairs_000.csv", 2, "3,60,"),
    ("test_pairs_000.csv", 3, "3,60"),
]


def raw(spark):
    return spark.createDataFrame(LINES, schemas.RAW_LINES)


def test_log_records(spark):
    got = sorted(tuple(r)[1:] for r in landing.parse_log_lines(raw(spark)).collect())
    assert got == [
        (2, 1, 10, 100, 50, 7, "1111", 2),
        (3, 2, 11, 101, 50, None, "1111", 1),
        (7, 3, 12, 100, 60, 8, "0511", None),
        (8, -4, 12, 100, 60, 8, "1111", 3),
    ]


def test_profiles_keep_trailing_empty_field_unless_strict(spark):
    got = sorted(tuple(r)[2:] for r in landing.parse_profile_lines(raw(spark)).collect())
    assert got == [(1, 2, 0), (2, 3, None), (3, None, None)]
    strict = sorted(r.user_id for r in landing.parse_profile_lines(raw(spark), strict=True).collect())
    assert strict == [1]


def test_pairs(spark):
    got = sorted(tuple(r) for r in landing.parse_pair_lines(raw(spark)).collect())
    assert got == [("test", "test_pairs_000.csv", 2, 3, 60, None),
                   ("train", "train_pairs_000.csv", 2, 1, 50, 1),
                   ("train", "train_pairs_000.csv", 4, 2, 50, 0)]


def test_audit_parts_sum_to_lines(spark):
    got = {r.file_name: r for r in landing.line_audit(raw(spark)).collect()}
    log = got["user_log_000_00.csv"]
    assert (log.lines, log.headers, log.blank, log.records, log.rejected) == (11, 1, 1, 4, 5)
    info = got["user_info_000.csv"]
    assert (info.lines, info.headers, info.blank, info.records, info.rejected) == (8, 2, 1, 3, 2)
    q = {(r.file_name, r.line_no) for r in landing.quarantine(raw(spark)).collect()}
    assert ("user_info_000.csv", 6) not in q and ("user_info_000.csv", 7) in q
    assert ("user_log_000_00.csv", 11) not in q


def test_landing_features_from_text(spark):
    f = landing_plans.landing_pair_features(raw(spark))
    rows = {(r.split, r.user_id): r for r in f.collect()}
    assert rows[("train", 1)].total_logs == 1 and rows[("train", 1)].buy == 1
    # A record with an empty action code counts in total_logs only.
    r = rows[("test", 3)]
    assert (r.total_logs, r.click, r.shopping_cart, r.buy, r.favourite) == (1, 0, 0, 0, 0)
    assert r.age_range is None
    assert len(f.collect()) == 3


def test_mixed_folder_routes_by_field_count(spark, scratch):
    import os
    path = os.path.join(scratch, "mixed")
    os.makedirs(path)
    # Invented lines: two log records, two profiles (one ends in an empty field) and junk.
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("1,10,100,50,7,1111,2\n2,11,101,60,,1111,1\n1,2,0\n3,3,\njunk\n")
    log, info = landing.read_mixed(spark, path)
    assert log.count() == 2 and sorted(r.user_id for r in info.collect()) == [1, 3]
    _, strict = landing.read_mixed(spark, path, drop_incomplete=True)
    assert [r.user_id for r in strict.collect()] == [1]


def test_mixed_folder_follows_headers_in_any_order(spark, scratch):
    import os
    # Invented files: columns reversed under a header, another one repeated within its file, and none.
    files = {"a": ",".join(schemas.LOG_COLUMNS[::-1]) + "\r\n2,0101,7,50,,10,1\r\n0,,,,,,2\r\n1,2\n",
             "b": "gender,user_id,age_range\n1,3,\n,4,8\ngender,user_id,age_range\n2,5,2\n1,1,1,1,1,1111,1\n",
             "c": "6,10,,50,,0102,1\n7,,1\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(text)
    log, info = landing.read_mixed(spark, scratch)
    assert sorted(map(tuple, log.collect())) == [(1, 10, None, 50, 7, "0101", 2), (2, None, None, None, None, None, 0), (6, 10, None, 50, None, "0102", 1)]
    assert {tuple(r) for r in info.collect()} == {(3, None, 1), (4, 8, None), (5, 2, 2), (7, None, 1)}


# Invented files whose first line is a record, with copies of it, or blank.
HEADERLESS = [
    ("user_info_001.csv", 1, "007,2,0"),
    ("user_info_001.csv", 2, "7,2,0"),
    ("user_info_001.csv", 3, "007,2,0\r"),
    ("user_info_001.csv", 4, "007,x,0"),
    ("user_info_002.csv", 1, ""),
    ("user_info_002.csv", 2, "8,1,1"),
    ("user_info_002.csv", 3, "\r"),
    ("notes.txt", 1, "anything"),
    ("notes.txt", 2, "else"),
]


def test_batch_and_stream_audit_files_without_a_header(spark, scratch):
    lines = spark.createDataFrame(HEADERLESS, schemas.RAW_LINES)
    expected = [("notes.txt", 2, 1, 0, 0, 1), ("user_info_001.csv", 4, 2, 0, 3, -1), ("user_info_002.csv", 3, 2, 2, 1, -2)]
    assert sorted(map(tuple, landing.line_audit(lines).collect())) == expected
    # The first lines arrive last.
    streams.ingest_batch(lines.where("line_no > 1"), scratch, 0)
    streams.ingest_batch(lines.where("line_no = 1"), scratch, 1)
    assert sorted(map(tuple, streams.read_landing_audit(spark, scratch).collect())) == expected
    rejected = [("notes.txt", 2, "else"), ("user_info_001.csv", 4, "007,x,0")]
    assert sorted(map(tuple, landing.quarantine(lines).collect())) == rejected
    assert sorted(map(tuple, streams.read_quarantine(spark, scratch).collect())) == rejected


def test_load_check_matches_copies_one_to_one(spark):
    columns = "user_id long, gender int"
    landed = spark.createDataFrame([(1, None), (1, None), (1, None), (2, 0)], columns)
    stored = spark.createDataFrame([(1, None), (1, None), (3, 1)], columns)
    empty = spark.createDataFrame([], columns)
    got = quality.load_check({"a": (landed, stored), "b": (empty, empty)}).collect()
    assert list(map(tuple, got)) == [("a", 4, 3, 2, 2, 1), ("b", 0, 0, 0, 0, 0)]
    assert sorted(map(tuple, quality.lost_records(landed, stored).collect())) == [(1, None, 1), (2, 0, 1)]


def test_mixed_lines_are_parsed_once(spark, scratch):
    with open(f"{scratch}/a", "w") as f:
        f.write("1,2,3,4,5,1111,2\n1,3,0\nuser_id,x\n")
    for table in landing.read_mixed(spark, scratch):
        assert table.count() == 1
        # Jobs that read a table again find parsed rows, not the text.
        assert table.inputFiles() and all(name.endswith(".parquet") for name in table.inputFiles())


def test_mixed_lines_are_cleaned_once_and_searched_for_headers_once(spark, scratch):
    with open(f"{scratch}/a", "w") as f:
        f.write("1,2,3,4,5,1111,2\n")
    lines = spark.read.text(scratch).selectExpr("_metadata.file_path as path", "value as line")
    plan = landing._in_table_order(landing._fields(lines))._jdf.queryExecution().executedPlan().toString()
    of_lines, of_headers = plan.split("BroadcastExchange")
    assert of_lines.count("regexp_replace") == 1
    # Comparing sorted names breaks generated code up, so only the search for headers does it.
    assert "array_sort" in of_headers and "array_sort" not in of_lines


def test_mixed_folder_keeps_odd_lines_apart(spark, scratch):
    # Invented lines: signs, blanks, surplus carriage returns, empty keys, copies, and a header below its file's records.
    files = {"a": "1,,,,,,\r\n1,,,,,,\n1,2,3,4,5,1111,2\r\r\n+1,2,3,4,5,1111,2\n1, 2,3,4,5,1111,2\n,2,3,4,5,1111,2\n\n\r\n"
                  "-1,007,3,4,5,0101,3000000000\n-1,007,3,4,5,0101,-0\n1,2,3,4,5,111,2\n4,,\n4,,\n,1,1\n5,3000000000,1\n",
             "b": "1,2,6\ngender,age_range,user_id\r\n0,,7\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as fh:
            fh.write(text)
    log, info = landing.read_mixed(spark, scratch)
    none = (None,) * 6
    assert sorted(map(tuple, log.collect()), key=str) == [(-1, 7, 3, 4, 5, "0101", 0), (1, *none), (1, *none)]
    assert sorted(map(tuple, info.collect()), key=str) == [(4, None, None), (4, None, None), (6, 2, 1), (7, None, 0)]
