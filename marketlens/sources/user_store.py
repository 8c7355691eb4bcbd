"""A lasting activity log kept by user, so that per-user work needs no shuffle.

The log is a Parquet table in buckets of users. Each delivery is a partition of
its own: adding one leaves the others' files alone, and adding it again, as
after a failure, replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import aggregates, joins
from marketlens.plans.features import labelled_pairs
from marketlens.session import path_exists, scoped_conf

BUCKETS = 64


def open_store(spark: SparkSession, path: str, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Name the store in folder ``path`` as ``table``, new or filled by earlier sessions, and return its rows.

    The number of buckets is part of the store: choose it for the expected size
    of the log, at some hundred MB a bucket and delivery, and keep it.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.USER_LOG.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery) "
              f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def bucket_count(spark: SparkSession, table: str) -> int:
    return int(next(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r["col_name"] == "Num Buckets"))


def add_delivery(log: DataFrame, table: str, delivery: str) -> None:
    """Add rows of the log under the delivery's name, replacing an earlier try of the same one."""
    spark = log.sparkSession
    rows = log.select(*schemas.LOG_COLUMNS, F.lit(delivery).alias("delivery")).repartition(bucket_count(spark, table), "user_id")
    with scoped_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rows.write.insertInto(table, overwrite=True)


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """All deliveries' rows, with the log's own columns."""
    return spark.table(table).select(*schemas.LOG_COLUMNS)


def pair_features(train: DataFrame, test: DataFrame, info: DataFrame, table: str) -> DataFrame:
    """The features of every pair from a log stored by user, which stays where it lies.

    Wanted merchants come as one list for each user, so the join needs the user
    alone; its buckets also serve the counting by user and merchant. The lists
    are dealt out like the log, or Spark might deal both anew.
    """
    spark = train.sparkSession
    pairs = labelled_pairs(train, test)
    wanted = pairs.repartition(bucket_count(spark, table), "user_id").groupBy("user_id").agg(F.collect_set("merchant_id").alias("wanted"))
    rows = read_log(spark, table).join(wanted, "user_id").where(F.array_contains("wanted", F.col("seller_id")))
    stats = aggregates.pair_activity(rows).withColumnRenamed("seller_id", "merchant_id")
    out = joins.attach_profile(joins.attach_activity(pairs, stats), joins.one_profile_per_user(info))
    return out.select("split", "user_id", "merchant_id", "label", *schemas.FEATURES)
