"""Readers for the four marketplace tables, as Parquet or as headered CSV.

Every reader returns the declared schema of :mod:`marketlens.schemas`, so
downstream plans never depend on inferred types. Parquet reads select and cast
only the declared columns, which keeps column pruning and filter pushdown
intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, schemas.TABLES[name])


def read_user_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_log")


def read_user_info(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_info")


def read_train_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_pairs")


def read_test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_pairs")


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def read_headered(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with column names from the header and every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's comma-separated file or folder, whatever the order of its columns.

    The header's names choose the columns; others, such as an empty
    probability on unlabelled pairs, are ignored. Empty fields and values of
    another type become null. Codes may be written as ``3`` or ``3.0``.
    """
    def typed(field: T.StructField):
        text = F.col(field.name)
        code = isinstance(field.dataType, T.IntegerType)
        return (text.try_cast("double").cast("int") if code else text.try_cast(field.dataType)).alias(field.name)

    return read_headered(spark, path).select(*map(typed, schemas.TABLES[name].fields))


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four tables of a folder with one ``{name}.csv`` file or folder for each."""
    return {name: read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", name)
            for name in ("train_pairs", "test_pairs", "user_info", "user_log")}
