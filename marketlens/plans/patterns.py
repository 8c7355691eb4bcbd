"""Frequent patterns: items that the same users buy, and paths that lead to a purchase."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import filters
from marketlens.session import scratch_path

# A pattern must hold for two, and for one in so many of all users or paths.
ITEM_SETS_ONE_IN, PATHS_ONE_IN = 10_000, 1_000


def _least(total: int, one_in: int) -> int:
    return max(2, -(-total // one_in))


def items_bought_together(log: DataFrame, one_in: int = ITEM_SETS_ONE_IN) -> DataFrame:
    """Sets of two or more items that the same users bought, with their buyers, share and lift.

    Lists every set that at least two and one in ``one_in`` of all buyers have
    bought. Lift compares that share with the one that independent purchases
    would give. Sets are grown from frequent ones only, in parallel by their rarest item.
    """
    baskets = (filters.purchases(log).where("item_id is not null")
               .groupBy("user_id").agg(F.collect_set("item_id").alias("items"))).persist()
    total = baskets.count()
    if not total:
        return log.sparkSession.createDataFrame([], "items string, size int, buyers bigint, share double, lift double")
    least = _least(total, one_in)
    sets = FPGrowth(minSupport=(least - 0.5) / total).fit(baskets).freqItemsets.persist()
    sets.count()
    baskets.unpersist()
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), F.col("freq").alias("item_buyers"))
    named = sets.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), "freq")
    return (named.select("items", "freq", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items").agg(F.first("freq").alias("buyers"), F.product(F.col("item_buyers") / total).alias("chance"))
            .select(F.array_join(F.col("items").cast("array<string>"), ",").alias("items"), F.size("items").alias("size"), "buyers",
                    (F.col("buyers") / total).alias("share"), (F.col("buyers") / total / F.col("chance")).alias("lift")))


def paths(log: DataFrame) -> DataFrame:
    """Distinct paths of users towards items: steps, and how many users and items followed them and bought.

    ``steps`` has one number for each day with clicks, carts or favourites, the
    sum of 2^code over the actions seen; days from the first purchase on are left out.
    """
    code = F.col("action_type")
    rows = log.where("item_id is not null and time_stamp is not null").where(
        code.isin(schemas.CLICK, schemas.CART, schemas.FAVOURITE, schemas.BUY))
    # A purchase counts as 0, so the first one is the least of all that was seen.
    action = F.when(code == schemas.BUY, 0).otherwise(F.pow(F.lit(2), code).cast("int")).alias("action")
    each = (rows.groupBy("user_id", "item_id").agg(F.collect_set(F.struct(action, "time_stamp")).alias("seen"))
            .select("seen", F.array_distinct("seen.time_stamp").alias("days"), F.array_min("seen").alias("least")))
    bought, first_buy = F.col("least.action") == 0, F.col("least.time_stamp")
    before = F.when(bought, F.filter("days", lambda d: d < first_buy)).otherwise(F.col("days"))

    def step(day: Column) -> Column:
        return F.aggregate("seen", F.lit(0), lambda sum_, x: sum_ + F.when(x["time_stamp"] == day, x["action"]).otherwise(0))

    return (each.where(~bought | (F.array_min("days") < first_buy))
            .select(F.transform(F.sort_array(before), step).alias("steps"), bought.alias("bought"))
            .groupBy("steps").agg(F.count("*").alias("paths"), F.count_if("bought").alias("buyers")))


def _extensions() -> Column:
    """All patterns that are one action longer, with the days on which a path can complete them."""
    codes = (schemas.CLICK, schemas.CART, schemas.FAVOURITE)
    last = F.try_element_at("pattern", F.lit(-1))

    def has(at: Column, code: int) -> Column:
        return F.get("steps", at).bitwiseAND(1 << code) > 0

    def option(pattern: Column, ends: Column) -> Column:
        return F.struct(pattern.alias("pattern"), ends.alias("ends"))

    def next_day(code: int) -> Column:
        after = F.sequence(F.lit(0), F.size("steps") - 1)
        return option(F.concat("pattern", F.array(F.lit(1 << code))),
                      F.filter(after, lambda at: (at > F.coalesce(F.get("ends", F.lit(0)), F.lit(-1))) & has(at, code)))

    def same_day(code: int) -> Column:
        longer = F.concat(F.slice("pattern", F.lit(1), F.greatest(F.size("pattern") - 1, F.lit(0))), F.array(last.bitwiseOR(1 << code)))
        ends = F.when(last < (1 << code), F.filter("ends", lambda at: has(at, code))).otherwise(F.array().cast("array<int>"))
        return option(longer, F.coalesce(ends, F.array().cast("array<int>")))

    return F.filter(F.array(*map(next_day, codes), *map(same_day, codes[1:])), lambda x: F.size(x["ends"]) > 0)


def paths_to_purchase(log: DataFrame, one_in: int = PATHS_ONE_IN) -> DataFrame:
    """Frequent sequences of clicks, carts and favourites on an item, and how often a purchase followed.

    Lists every pattern that at least two and one in ``one_in`` of all paths
    follow. Equal paths are one row with a count. Patterns grow by one action a
    time, and only frequent ones grow on; a path keeps the days on which it can complete each pattern.
    """
    spark = log.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "patterns")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    known = saved(paths(log))
    least = _least(known.agg(F.sum("paths")).first()[0] or 0, one_in)
    grown = known.select("steps", "paths", "buyers", F.array().cast("array<int>").alias("pattern"), F.array().cast("array<int>").alias("ends"))
    found = []
    while True:
        longer = saved(grown.select("steps", "paths", "buyers", F.inline(_extensions())))
        frequent = saved(longer.groupBy("pattern").agg(F.sum("paths").alias("paths"), F.sum("buyers").alias("buyers"))
                         .where(F.col("paths") >= least))
        found.append(frequent)
        if frequent.isEmpty():
            break
        grown = longer.join(frequent.select("pattern"), "pattern", "left_semi")

    def codes(step: Column) -> Column:
        return F.array_join(F.filter(F.array(*[F.when(step.bitwiseAND(1 << c) > 0, F.lit(str(c))) for c in (0, 1, 3)]),
                                     lambda c: c.isNotNull()), ",")

    return reduce(DataFrame.union, found).select(
        F.array_join(F.transform("pattern", codes), ">").alias("pattern"), F.size("pattern").alias("days"), "paths", "buyers",
        C.ratio("buyers", "paths").alias("conversion"))
