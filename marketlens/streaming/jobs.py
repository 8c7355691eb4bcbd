"""Streaming jobs over the activity log and the landing lines.

Each ``start_*`` function wires a stream to its checkpoint and output
folder and returns a started query; each ``read_*`` function reads what the
stream has published so far. Streams run with any trigger; the
``availableNow`` trigger processes everything present and stops, and a
later start resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import filters, joins, ranking
from marketlens.plans import demographics, rankings
from marketlens.sources import landing
from marketlens.streaming import io


def _writer(df: DataFrame, mode: str, checkpoint: str, available_now: bool,
            trigger_seconds: int | None) -> DataStreamWriter:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        return w.trigger(availableNow=True)
    if trigger_seconds:
        return w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w


def start_hottest_items(log: DataFrame, out: str, checkpoint: str, day: str = schemas.SALE_DAY,
                        actions: Iterable[int] = schemas.ENGAGEMENTS, k: int = 100,
                        available_now: bool = True, trigger_seconds: int | None = None):
    """Running item counts in state; the current top k is published after each batch."""
    counts = (rankings.sale_day_engagements(log, day, actions)
              .where(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("actions")))
    top = io.publisher(out, lambda b: ranking.top_k(b, "item_id", "actions", k))
    return (_writer(counts, "complete", checkpoint, available_now, trigger_seconds)
            .foreachBatch(top).start())


def start_popular_merchants_young(log: DataFrame, info: DataFrame, out: str, checkpoint: str,
                                  day: str = schemas.SALE_DAY,
                                  actions: Iterable[int] = schemas.ENGAGEMENTS,
                                  ages: Iterable[int] = schemas.YOUNG_AGES, k: int = 100,
                                  available_now: bool = True, trigger_seconds: int | None = None):
    """Each batch is semi-joined to the fixed young cohort; merchant counts stay in state."""
    cohort = filters.young_users(info, ages).select("user_id").distinct()
    rows = rankings.sale_day_engagements(log, day, actions).where(F.col("seller_id").isNotNull())
    counts = (joins.cohort_actions(rows, cohort)
              .groupBy("seller_id").agg(F.count(F.lit(1)).alias("actions")))
    top = io.publisher(out, lambda b: ranking.top_k(b, "seller_id", "actions", k))
    return (_writer(counts, "complete", checkpoint, available_now, trigger_seconds)
            .foreachBatch(top).start())


def start_daily_action_counts(log: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True, trigger_seconds: int | None = None):
    """Two stateful streams: rows per (day, action), and distinct users per
    (day, action) through a deduplicated (day, action, user) state. No row is
    dropped for lateness, so distinct counts stay exact across batches."""
    keys = ["time_stamp", "action_type"]
    rows = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("actions"))
    users = (log.dropDuplicates([*keys, "user_id"])
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("users")))
    q1 = (_writer(rows, "complete", f"{checkpoint}/actions", available_now, trigger_seconds)
          .foreachBatch(io.publisher(f"{out}/actions")).start())
    q2 = (_writer(users, "complete", f"{checkpoint}/users", available_now, trigger_seconds)
          .foreachBatch(io.publisher(f"{out}/users")).start())
    return q1, q2


def read_daily_action_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = io.read_latest(spark, f"{out}/actions")
    users = io.read_latest(spark, f"{out}/users")
    joined = joins.null_safe_join(rows, users, ["time_stamp", "action_type"], "full")
    return joined.select("time_stamp", "action_type",
                         F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
                         F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


PAIR_KEYS = ["user_id", "seller_id"]


def _pair_state_aggs():
    def distinct_with_null(c):
        return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")
    return [
        F.count(F.lit(1)).alias("total_logs"),
        distinct_with_null("item_id").alias("browse_items"),
        distinct_with_null("cat_id").alias("browse_categories"),
        distinct_with_null("time_stamp").alias("browse_days"),
        *[F.count_if(F.col("action_type") == code).alias(name)
          for code, name in enumerate(schemas.ACTION_COLUMNS)],
    ]


# Batches between compactions of the keyed pair table.
COMPACT_EVERY = 10


def read_pair_table(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The keyed pair table: the newest row of every key across the latest
    snapshot and the deltas written after it (up to batch ``upto``)."""
    snaps = [v for v in io.committed_versions(spark, f"{table}/snapshots")
             if upto is None or v < upto]
    base_id = snaps[-1] if snaps else -1
    deltas = [v for v in io.committed_versions(spark, f"{table}/deltas")
              if v > base_id and (upto is None or v <= upto)]
    parts = []
    if base_id >= 0:
        parts.append(spark.read.parquet(io.version_path(f"{table}/snapshots", base_id))
                     .withColumn("__v", F.lit(base_id)))
    for v in deltas:
        parts.append(spark.read.parquet(io.version_path(f"{table}/deltas", v))
                     .withColumn("__v", F.lit(v)))
    if not parts:
        raise FileNotFoundError(f"nothing published under {table}")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in rows.columns if c not in (*PAIR_KEYS, "__v")]
    newest = rows.groupBy(*PAIR_KEYS).agg(F.max_by(F.struct(*values), "__v").alias("row"))
    return newest.select(*PAIR_KEYS, *[F.col(f"row.{c}").alias(c) for c in values])


def merge_pairs(batch: DataFrame, table: str, batch_id: int,
                compact_every: int = COMPACT_EVERY) -> None:
    """Upsert a batch of changed pairs into the keyed table, merge-on-read.

    The batch's rows (each a pair's full current aggregate) are written as
    this batch's delta, so the write costs what the batch costs. Every
    ``compact_every`` batches the deltas are folded into a new snapshot.
    Replaying a batch rewrites the same delta (and the same snapshot), so it
    changes nothing.
    """
    spark = batch.sparkSession
    io.write_version(batch, f"{table}/deltas", batch_id, keep_history=True)
    if (batch_id + 1) % compact_every:
        return
    snaps_before = [v for v in io.committed_versions(spark, f"{table}/snapshots") if v < batch_id]
    io.write_version(read_pair_table(spark, table, upto=batch_id), f"{table}/snapshots", batch_id)
    # Deltas already folded into the previous snapshot are no longer read.
    if snaps_before:
        io.remove_written_before(spark, f"{table}/deltas", snaps_before[-1] + 1)


def start_pair_activity_upsert(log: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True, trigger_seconds: int | None = None):
    """Per-pair activity (with the sets behind distinct counts) kept in state;
    each batch's changed pairs are merged into the keyed table."""
    state = (log.where(F.col("seller_id").isNotNull())
             .groupBy(*PAIR_KEYS).agg(*_pair_state_aggs()))
    return (_writer(state, "update", checkpoint, available_now, trigger_seconds)
            .foreachBatch(lambda b, i: merge_pairs(b, table, i)).start())


def start_buyer_gender_share(log: DataFrame, info: DataFrame, out: str, checkpoint: str,
                             day: str = schemas.SALE_DAY,
                             available_now: bool = True, trigger_seconds: int | None = None):
    """The set of buyers seen is deduplicated state; counts per gender follow it.

    Conflicting profiles of one user are an error.
    """
    known = filters.with_gender(joins.one_profile_per_user(info)).select("user_id", "gender")
    buyers = (filters.purchases(filters.on_day(log, day)).select("user_id")
              .join(known, "user_id", "inner")
              .dropDuplicates(["user_id", "gender"])
              .groupBy("gender").agg(F.count(F.lit(1)).alias("buyers")))
    return (_writer(buyers, "complete", checkpoint, available_now, trigger_seconds)
            .foreachBatch(io.publisher(out)).start())


def read_buyer_gender_share(spark: SparkSession, out: str) -> DataFrame:
    counts = io.read_latest(spark, out)
    segs = demographics.gender_segments(spark)
    full = (segs.join(counts, "gender", "left")
            .withColumn("buyers", F.coalesce("buyers", F.lit(0)).cast("bigint")))
    return (full.withColumn("pct", C.share_pct("buyers", F.sum("buyers").over(Window.partitionBy())))
            .orderBy("position").select("gender", "gender_name", "buyers", "pct"))


LANDING_TABLES = ("user_log", "user_info", "pairs", "unaccepted", "tallies")


def ingest_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Route one batch of landing lines into typed tables, unaccepted lines
    and per-file tallies, each written to this batch's own folder."""
    lines = batch.cache()
    classified = landing.classify_lines(lines)
    try:
        keep = {"keep_history": True}
        io.write_version(landing.parse_log_lines(lines), f"{root}/user_log", batch_id, **keep)
        io.write_version(landing.parse_profile_lines(lines), f"{root}/user_info", batch_id, **keep)
        io.write_version(landing.parse_pair_lines(lines), f"{root}/pairs", batch_id, **keep)
        io.write_version(classified.where(~F.col("record") & ~F.col("blank"))
                         .select("file_name", "line_no", "line", "text"),
                         f"{root}/unaccepted", batch_id, **keep)
        io.write_version(landing.tally_lines(classified), f"{root}/tallies", batch_id, **keep)
    finally:
        lines.unpersist()


def start_landing_ingest(raw: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True, trigger_seconds: int | None = None):
    return (_writer(raw, "append", checkpoint, available_now, trigger_seconds)
            .foreachBatch(lambda b, i: ingest_batch(b, root, i)).start())


def read_ingested(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All committed batches of one ingested table."""
    versions = io.committed_versions(spark, f"{root}/{table}")
    paths = [io.version_path(f"{root}/{table}", v) for v in versions]
    return spark.read.parquet(*paths)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ingested lines that are neither records, blank nor headers."""
    headers = read_ingested(spark, root, "tallies").where("is_first").select("file_name", "text_key")
    return (read_ingested(spark, root, "unaccepted").withColumn("text_key", landing.text_key())
            .join(headers, ["file_name", "text_key"], "left_anti").select("file_name", "line_no", "line"))


def read_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all lines ingested so far, as the batch audit gives it."""
    return landing.audit_tallies(read_ingested(spark, root, "tallies"))
