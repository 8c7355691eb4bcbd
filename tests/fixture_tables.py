"""A small invented marketplace: repeated actions, ties, a blank gender on a
young user, unknown codes, both codes of the oldest band, empty bands, a buy
on another day, a buyer with no profile, a null category and a pair with no
activity. All ids and values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas

USER_INFO = """\
1,1,1
2,2,0
3,3,
4,4,0
5,7,1
6,8,0
7,0,2
8,,
9,3,1"""

USER_LOG = """\
1,10,100,50,7,1111,2
1,10,100,50,7,1111,2
1,11,101,50,7,0511,0
1,10,102,50,,1111,3
2,11,101,50,7,1111,1
2,12,100,60,8,1111,2
3,12,100,60,8,1111,2
4,11,101,50,7,1111,2
5,13,103,70,9,1111,2
6,13,103,70,9,1111,2
7,10,100,50,7,1111,2
8,14,103,70,9,1111,2
9,10,100,50,7,1111,0
9,12,100,60,8,1110,2
99,15,,70,9,1111,2"""

TRAIN_PAIRS = """\
1,50,1
2,60,0
3,60,0
4,60,1
8,70,0
99,70,0"""


def _parse(text: str, schema) -> list[tuple]:
    rows = []
    for line in text.splitlines():
        values = []
        for field, raw in zip(schema.fields, line.split(",")):
            if raw == "":
                values.append(None)
            elif field.dataType.typeName() in ("long", "integer"):
                values.append(int(raw))
            else:
                values.append(raw)
        rows.append(tuple(values))
    return rows


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    log = spark.createDataFrame(_parse(USER_LOG, schemas.USER_LOG), schemas.USER_LOG)
    info = spark.createDataFrame(_parse(USER_INFO, schemas.USER_INFO), schemas.USER_INFO)
    train = spark.createDataFrame(_parse(TRAIN_PAIRS, schemas.TRAIN_PAIRS), schemas.TRAIN_PAIRS)
    test = train.select("user_id", "merchant_id")
    return {"user_log": log, "user_info": info, "train_pairs": train, "test_pairs": test}
