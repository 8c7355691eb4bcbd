"""Writers and readers of report, feature and prediction files.

A report is small (bounded by its k or its segment count), so it is written
as one ordered text file. Feature and prediction files are written in
parallel, one part file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import columns as C

FEATURE_FILE_COLUMNS = ["user_id", "merchant_id", "label", "age_range", "gender",
                        *schemas.COUNT_FEATURES]


def write_report(lines: DataFrame, path: str, order: str = "position",
                 mode: str = "errorifexists") -> None:
    """Write a short report as one ordered UTF-8 text file.

    ``mode`` defaults to failing when the target exists; pass ``overwrite``
    to replace it.
    """
    (lines.coalesce(1).sortWithinPartitions(order).select("line")
     .write.mode(mode).text(path))


def write_features(features: DataFrame, path: str, labelled: bool = True,
                   mode: str = "errorifexists") -> None:
    """Write feature rows as headerless comma-separated text.

    Nulls are written as the text ``null``; the label and profile codes print
    as decimals (``1.0``), counts as integers.
    """
    cols = [c for c in FEATURE_FILE_COLUMNS if labelled or c != "label"]
    doubles = {"label", "age_range", "gender"}
    out = features.select(*[F.col(c).cast("double").alias(c) if c in doubles else F.col(c)
                            for c in cols])
    (out.write.mode(mode).option("header", False).option("nullValue", "null")
     .option("emptyValue", "").csv(path))


def feature_file_schema(labelled: bool = True) -> T.StructType:
    doubles = {"label", "age_range", "gender"}
    return T.StructType([
        T.StructField(c, T.DoubleType() if c in doubles else T.LongType())
        for c in FEATURE_FILE_COLUMNS if labelled or c != "label"])


def read_features(spark: SparkSession, path: str, labelled: bool = True,
                  header: bool = False) -> DataFrame:
    """Read feature rows by position with ``null`` as null; codes become int."""
    df = (spark.read.option("header", header).option("nullValue", "null")
          .option("mode", "FAILFAST").schema(feature_file_schema(labelled)).csv(path))
    return df.select(*[F.col(c).cast("int").alias(c) if c in ("label", "age_range", "gender")
                       else F.col(c) for c in df.columns])


def write_feature_folder(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the pair features of both splits as text, in the folders ``train`` and ``test``."""
    # Both folders come from one pass over the log.
    kept = features.persist()
    try:
        write_features(kept.where("split = 'train'"), f"{path}/train", True, mode)
        write_features(kept.where("split = 'test'"), f"{path}/test", False, mode)
    finally:
        kept.unpersist()


def read_feature_folder(spark: SparkSession, path: str) -> DataFrame:
    """The pair features that :func:`write_feature_folder` saved."""
    train, test = read_features(spark, f"{path}/train"), read_features(spark, f"{path}/test", labelled=False)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumns({"split": F.lit("test"), "label": F.lit(None).cast("int")})))


def write_predictions(scored: DataFrame, path: str, prob: str = "prob",
                      mode: str = "errorifexists") -> None:
    """Write headerless ``user_id,merchant_id,prob`` lines with 16 decimals."""
    line = F.concat_ws(",", F.col("user_id").cast("string"), F.col("merchant_id").cast("string"),
                       C.fixed(prob, 16))
    scored.select(line.alias("value")).write.mode(mode).text(path)


def write_class_probabilities(scored: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write pair keys with both class probabilities under a header."""
    (scored.select("user_id", "merchant_id", "prob_0", "prob_1", "prediction")
     .write.mode(mode).option("header", True).csv(path))
