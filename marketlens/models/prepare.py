"""Model inputs and reproducible splits of labelled pairs.

Splits and folds come from an MD5 hash of the seed and the pair key, so a
pair's subset is the same on reruns, for any row order, partitioning or
subset of the table, and needs no shuffle or sampling state.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.session import checkpoint_root

DEFAULT_SEED = 20151111
HOLDOUT_SHARE = 0.2
FOLDS = 5


def pair_uniform(seed: int, salt: str | Column, keys=("user_id", "merchant_id")) -> Column:
    """A number in [0, 1) that depends only on the seed, a salt and the pair key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[F.col(k).cast("string") for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return bits / F.lit(float(2 ** 32))


def holdout_flag(seed: int = DEFAULT_SEED, share: float = HOLDOUT_SHARE) -> Column:
    """True for pairs in the hold-out set."""
    return pair_uniform(seed, "holdout") < F.lit(share)


def fold_of(seed: int = DEFAULT_SEED, folds: int = FOLDS) -> Column:
    """The pair's cross-validation fold, 0 .. folds-1."""
    return F.floor(pair_uniform(seed, "fold") * folds).cast("int")


def holdout_assignment(train: DataFrame, seed: int = DEFAULT_SEED,
                       share: float = HOLDOUT_SHARE) -> DataFrame:
    """Each labelled pair with subset 'fit' or 'holdout'."""
    return train.select("user_id", "merchant_id", "label",
                        F.when(holdout_flag(seed, share), "holdout").otherwise("fit").alias("subset"))


def cv_fold_assignment(train: DataFrame, seed: int = DEFAULT_SEED, folds: int = FOLDS) -> DataFrame:
    """Each labelled pair with its fold."""
    return train.select("user_id", "merchant_id", "label", fold_of(seed, folds).alias("fold"))


def out_of_fold(train: DataFrame, score_fold: Callable[[int, DataFrame, DataFrame], DataFrame],
                folds: int = FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score each fold's rows by a model that has seen the other folds only.

    ``score_fold(fold, others, rows)`` fits on ``others`` and returns ``rows``
    with scores. Folds run concurrently; the result is written once, because
    curves, areas and reports all read it.
    """
    rows = train.withColumn("fold", fold_of(seed, folds))
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(lambda f: score_fold(f, rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)),
                              range(folds)))
    return materialize(reduce(DataFrame.unionByName, parts))


def assemble(filled: DataFrame, output: str = "features", inputs: list[str] = schemas.FEATURES) -> DataFrame:
    """Pack filled feature columns, by default the usual ten, into one vector column, unscaled."""
    return VectorAssembler(inputCols=inputs, outputCol=output,
                           handleInvalid="error").transform(filled)


def with_double_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


HOLDOUT_ASSIGNMENT_SQL = f"""
SELECT user_id, merchant_id, label,
  CASE WHEN CAST(('0x' || substr(md5('{DEFAULT_SEED}:holdout:' || user_id || ':' || merchant_id), 1, 8)) AS UBIGINT)
            / 4294967296.0 < {HOLDOUT_SHARE} THEN 'holdout' ELSE 'fit' END AS subset
FROM train_pairs
"""

CV_FOLD_ASSIGNMENT_SQL = f"""
SELECT user_id, merchant_id, label,
  CAST(floor(CAST(('0x' || substr(md5('{DEFAULT_SEED}:fold:' || user_id || ':' || merchant_id), 1, 8)) AS UBIGINT)
             / 4294967296.0 * {FOLDS}) AS INTEGER) AS fold
FROM train_pairs
"""


# Rows per partition for iterative model fitting: enough work per task that
# scheduling overhead does not dominate each of the solver's passes.
ROWS_PER_PARTITION = 1_000_000


def materialize(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Write rows once to the shared checkpoint folder and continue from there.

    Cuts the lineage (later plans are analysed against a short plan, and a
    lost executor re-reads the files instead of recomputing the features),
    then coalesces to as many partitions as the row count needs.
    """
    checkpoint_root(df.sparkSession)
    # Persisted first: writing the checkpoint would otherwise compute the
    # rows a second time.
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    n = saved.count()
    target = max(1, math.ceil(n / rows_per_partition))
    if target < saved.rdd.getNumPartitions():
        return saved.coalesce(target)
    return saved


def spread(df: DataFrame) -> DataFrame:
    """Deal pairs to all cores, for work that takes long for each row, such as scoring by hundreds of trees."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "user_id", "merchant_id")


def compact(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION,
            min_partitions: int = 1) -> DataFrame:
    """Cache rows that a solver will scan many times, in as many partitions
    as their count needs, but at least ``min_partitions``.

    Latency-bound solvers (one small aggregate per iteration) want few
    partitions; compute-bound ones (forests) want one per core. The caller
    unpersists the result after fitting.
    """
    cached = df.cache()
    n = cached.count()
    target = max(min_partitions, math.ceil(n / rows_per_partition), 1)
    current = cached.rdd.getNumPartitions()
    if target == current:
        return cached
    out = (cached.coalesce(target) if target < current else cached.repartition(target)).cache()
    out.count()
    cached.unpersist()
    return out
