"""Streams fed in several files, stopped and resumed from their checkpoints."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import activity, demographics, rankings
from marketlens.sources import landing
from marketlens.sources.tables import read_raw_lines, read_user_info, read_user_log
from marketlens.streaming import io as stream_io
from marketlens.streaming import jobs as streams
from tests.helpers import same_rows


def _split_into_files(df, folder, name, parts):
    """Write a table as several part files, in row order, one folder per part."""
    with_id = df.withColumn("__i", F.monotonically_increasing_id())
    n = with_id.count()
    rows = with_id.orderBy("__i").collect()
    paths = []
    step = (n + parts - 1) // parts
    cols = [c for c in df.columns]
    for p in range(parts):
        chunk = [tuple(r[c] for c in cols) for r in rows[p * step:(p + 1) * step]]
        path = os.path.join(folder, f"part{p}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, scratch, table, df, parts=3):
    """Stage a table in a landing folder file by file; returns (landing, staged parts)."""
    staged = _split_into_files(df, os.path.join(scratch, "staged"), table, parts)
    landing_dir = os.path.join(scratch, f"{table}.parquet")
    os.makedirs(landing_dir)
    return landing_dir, staged


def _move_in(part, landing_dir, k):
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(landing_dir, f"{k:03d}-{f}"))


def test_hottest_items_resumes_from_checkpoint(spark, scratch):
    log = read_user_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    landing_dir, parts = _stage(spark, scratch, "user_log", log)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _move_in(parts[0], landing_dir, 0)
    _move_in(parts[1], landing_dir, 1)
    stream = stream_io.table_stream(spark, scratch, "user_log", max_files_per_trigger=1)
    stream_io.run_available(lambda: streams.start_hottest_items(stream, out, ckpt))
    first = stream_io.committed_versions(spark, out)
    _move_in(parts[2], landing_dir, 2)
    stream = stream_io.table_stream(spark, scratch, "user_log", max_files_per_trigger=1)
    stream_io.run_available(lambda: streams.start_hottest_items(stream, out, ckpt))
    # Older versions are pruned; the newest two remain.
    assert first == [0, 1] and stream_io.committed_versions(spark, out) == [1, 2]
    got = [tuple(r) for r in stream_io.read_latest(spark, out).collect()]
    expected = [tuple(r) for r in rankings.hottest_items(log).collect()]
    assert got == expected


def test_counts_upsert_and_gender_share_over_batches(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log, info = read_user_log(spark, folder), read_user_info(spark, folder)
    landing_dir, parts = _stage(spark, scratch, "user_log", log)
    for k, p in enumerate(parts):
        _move_in(p, landing_dir, k)

    def stream():
        return stream_io.table_stream(spark, scratch, "user_log", max_files_per_trigger=1)

    q1, q2 = streams.start_daily_action_counts(stream(), f"{scratch}/daily", f"{scratch}/c1")
    stream_io.run_available(lambda: q1)
    stream_io.run_available(lambda: q2)
    got = streams.read_daily_action_counts(spark, f"{scratch}/daily").collect()
    assert same_rows(got, activity.daily_action_counts(log).collect()) is None

    stream_io.run_available(lambda: streams.start_pair_activity_upsert(
        stream(), f"{scratch}/pairs", f"{scratch}/c2"))
    assert stream_io.committed_versions(spark, f"{scratch}/pairs/deltas") == [0, 1, 2]
    got = streams.read_pair_table(spark, f"{scratch}/pairs").collect()
    assert same_rows(got, activity.user_merchant_activity(log).collect()) is None

    stream_io.run_available(lambda: streams.start_buyer_gender_share(
        stream(), info, f"{scratch}/gender", f"{scratch}/c3"))
    got = streams.read_buyer_gender_share(spark, f"{scratch}/gender").collect()
    assert same_rows(got, demographics.buyer_gender_share(log, info).collect(), ordered=True) is None


def test_replayed_merge_and_compaction_change_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    schema = "user_id long, seller_id long, total_logs long"
    batches = [
        [(1, 1, 5), (2, 1, 3)],
        [(1, 1, 7), (3, 2, 1)],
        [(2, 1, 4)],
        [(4, 4, 1), (1, 1, 9)],
        [(5, 5, 2)],
    ]
    for i, rows in enumerate(batches):
        streams.merge_pairs(spark.createDataFrame(rows, schema), table, i, compact_every=2)
    expected = [(1, 1, 9), (2, 1, 4), (3, 2, 1), (4, 4, 1), (5, 5, 2)]
    assert sorted(map(tuple, streams.read_pair_table(spark, table).collect())) == expected
    assert stream_io.committed_versions(spark, f"{table}/snapshots") == [1, 3]
    # Deltas folded into an older snapshot are gone; the rest remain.
    assert stream_io.committed_versions(spark, f"{table}/deltas") == [2, 3, 4]
    for i in (3, 4):
        streams.merge_pairs(spark.createDataFrame(batches[i], schema), table, i, compact_every=2)
    assert sorted(map(tuple, streams.read_pair_table(spark, table).collect())) == expected


def test_landing_ingest_matches_batch_audit(spark, scratch):
    raw = read_raw_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    landing_dir, parts = _stage(spark, scratch, "raw_lines", raw)
    for k, p in enumerate(parts[:2]):
        _move_in(p, landing_dir, k)
    root, ckpt = f"{scratch}/tables", f"{scratch}/ckpt"

    def run():
        s = stream_io.table_stream(spark, scratch, "raw_lines", max_files_per_trigger=1)
        stream_io.run_available(lambda: streams.start_landing_ingest(s, root, ckpt))

    run()
    _move_in(parts[2], landing_dir, 2)
    run()
    got = streams.read_landing_audit(spark, root).collect()
    assert same_rows(got, landing.line_audit(raw).collect()) is None
    log = streams.read_ingested(spark, root, "user_log").drop("batch").collect()
    assert same_rows(log, landing.parse_log_lines(raw).collect()) is None
    quarantine = streams.read_quarantine(spark, root).collect()
    assert same_rows(quarantine, landing.quarantine(raw).collect()) is None


def test_other_streams_resume_from_their_checkpoints(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log, info = read_user_log(spark, folder), read_user_info(spark, folder)
    landing_dir, parts = _stage(spark, scratch, "user_log", log, parts=2)

    def run():
        def stream():
            return stream_io.table_stream(spark, scratch, "user_log", max_files_per_trigger=1)

        stream_io.run_available(lambda: streams.start_popular_merchants_young(
            stream(), info, f"{scratch}/merchants", f"{scratch}/c1"))
        stream_io.run_available(lambda: streams.start_buyer_gender_share(stream(), info, f"{scratch}/gender", f"{scratch}/c2"))
        stream_io.run_available(lambda: streams.start_pair_activity_upsert(stream(), f"{scratch}/pairs", f"{scratch}/c3"))
        for query in streams.start_daily_action_counts(stream(), f"{scratch}/daily", f"{scratch}/c4"):
            stream_io.run_available(lambda q=query: q)

    for k, part in enumerate(parts):  # every stream ends between the two parts and is started again
        _move_in(part, landing_dir, k)
        run()
    for got, expected in [
            (stream_io.read_latest(spark, f"{scratch}/merchants"), rankings.popular_merchants_young(log, info)),
            (streams.read_buyer_gender_share(spark, f"{scratch}/gender"), demographics.buyer_gender_share(log, info)),
            (streams.read_pair_table(spark, f"{scratch}/pairs"), activity.user_merchant_activity(log)),
            (streams.read_daily_action_counts(spark, f"{scratch}/daily"), activity.daily_action_counts(log))]:
        assert same_rows(got.collect(), expected.collect()) is None


def test_conflicting_profiles_stop_the_gender_stream(spark, scratch):
    log = spark.createDataFrame([(1, 5, 1, 7, None, schemas.SALE_DAY, schemas.BUY)], schemas.USER_LOG)
    log.write.parquet(f"{scratch}/user_log.parquet")
    for name, rows in (("same", [(1, 3, 0), (1, 3, 0)]), ("other", [(1, 3, 0), (1, 3, 1)])):
        info = spark.createDataFrame(rows, schemas.USER_INFO)

        def start():
            return streams.start_buyer_gender_share(stream_io.table_stream(spark, scratch, "user_log"), info,
                                                 f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint")
        if name == "same":
            stream_io.run_available(start)
            assert sum(r["buyers"] for r in streams.read_buyer_gender_share(spark, f"{scratch}/{name}/out").collect()) == 1
        else:
            with pytest.raises(Exception, match="conflicting profile rows"):
                stream_io.run_available(start)
