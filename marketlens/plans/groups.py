"""Groups of merchants that share buyers far more than chance would have it.

Merchants move to the group that gains most from them, until hardly any does;
then each group becomes one node and the groups are grouped in the same way (the
Louvain method). All moves of a round happen at once, so only a changing part of the
nodes moves in each: neighbours then seldom swap places.

The graph has at most one edge for two merchants, however large the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import joins
from marketlens.plans.loyalty import common_buyers
from marketlens.session import scratch_path

ROUNDS, LEVELS = 16, 8
# A node moves in one round of so many, on average.
SHARES = 2
# A level ends when fewer than one node in so many has moved in the last rounds.
STILL = 200


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.coalesce(8).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(nodes: DataFrame, edges: DataFrame, total: float, turn: int) -> DataFrame:
    """Nodes (node, weight, community) after one round; ``moved`` tells which have changed."""
    sizes = nodes.groupBy("community").agg(F.sum("weight").alias("size"))
    ties = (edges.join(nodes.select(F.col("node").alias("other"), "community"), "other")
            .groupBy("node", "community").agg(F.sum("tie").alias("tie"))
            .unionByName(nodes.select("node", "community", F.lit(0).cast("bigint").alias("tie")))
            .groupBy("node", "community").agg(F.sum("tie").alias("tie")))
    stays = F.col("community") == F.col("own")
    rest = F.col("size") - F.when(stays, F.col("weight")).otherwise(0)
    gain = F.col("tie") - F.col("weight") * rest / F.lit(float(total))
    options = (ties.join(nodes.select("node", "weight", F.col("community").alias("own")), "node").join(sizes, "community")
               .select("node", "weight", "own", F.struct(F.round(gain, 6).alias("gain"), stays.alias("stays"), (-F.col("community")).alias("key")).alias("option")))
    best = options.groupBy("node", "weight", "own").agg((-F.max("option")["key"]).alias("best"))
    active = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(SHARES)) == 0
    return best.select("node", "weight", F.when(active, F.col("best")).otherwise(F.col("own")).alias("community"),
                       (active & (F.col("best") != F.col("own"))).alias("moved"))


def communities(ties: DataFrame) -> DataFrame:
    """Divide a weighted graph into communities of high modularity: node, community.

    ``ties`` has one row (a, b, tie) for two different nodes. Every node has a
    tie, and nodes that no chain of ties joins never share a community.
    Rounds and levels are bounded.
    """
    edges = _saved(ties.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "tie"),
                                                F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "tie")))), "edges")
    total = edges.agg(F.sum("tie")).first()[0] or 0
    # A node's weight counts ties inside it, too, once nodes stand for groups.
    nodes = _saved(edges.groupBy("node").agg(F.sum("tie").alias("weight")).withColumn("community", F.col("node")), "nodes")
    members = nodes.select("node", F.col("node").alias("community"))
    for _ in range(LEVELS):
        count, quiet, changed = nodes.count(), 0, 0
        for turn in range(ROUNDS):
            after = _saved(_moved(nodes, edges, total, turn), "nodes")
            moved = after.where("moved").count()
            nodes, changed = after.drop("moved"), changed + moved
            quiet = quiet + 1 if moved * STILL < count else 0
            if quiet == SHARES:
                break
        if not changed:
            break
        found = nodes.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members = _saved(members.join(found, "community").select("node", F.col("next").alias("community")), "members")
        ends = [nodes.select(F.col("node").alias(c), F.col("community").alias(f"{c}_group")) for c in ("node", "other")]
        edges = _saved(edges.join(ends[0], "node").join(ends[1], "other").where("node_group <> other_group")
                       .groupBy(F.col("node_group").alias("node"), F.col("other_group").alias("other")).agg(F.sum("tie").alias("tie")), "edges")
        nodes = _saved(nodes.groupBy(F.col("community").alias("node")).agg(F.sum("weight").alias("weight"))
                       .withColumn("community", F.col("node")), "nodes")
    return members


def quality(ties: DataFrame, found: DataFrame) -> DataFrame:
    """The grouping's modularity: how much of the ties lies inside groups, less what chance would give."""
    sides = [found.select(F.col("node").alias(c), F.col("community").alias(f"{c}_group")) for c in ("a", "b")]
    named = ties.join(sides[0], "a").join(sides[1], "b")
    inside = named.where("a_group = b_group").groupBy(F.col("a_group").alias("g")).agg(F.sum("tie").alias("inside"))
    weights = (named.select(F.inline(F.array(F.struct(F.col("a_group").alias("g"), "tie"), F.struct(F.col("b_group").alias("g"), "tie"))))
               .groupBy("g").agg(F.sum("tie").alias("weight")))
    both = joins.attach_scalar(weights.join(inside, "g", "left"), ties.agg((2 * F.sum("tie")).alias("total")))
    return both.agg(F.sum(2 * F.coalesce("inside", F.lit(0)) / F.col("total") - F.pow(F.col("weight") / F.col("total"), 2)).alias("quality"))


def merchant_ties(log: DataFrame) -> DataFrame:
    """Common buyers of any two merchants: a, b, tie."""
    return common_buyers(log).where("a <> b").withColumnRenamed("common_buyers", "tie")


def merchant_groups(log: DataFrame) -> DataFrame:
    """Every merchant with common buyers and its group, named by the group's smallest id."""
    ties = _saved(merchant_ties(log), "ties")
    found = communities(ties)
    weights = (ties.select("tie", F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.sum("tie").alias("weight")))
    groups = found.groupBy("community").agg(F.min("node").alias("group_id"), F.count("*").alias("members"))
    return (found.join(groups, "community").join(weights, "node")
            .select(F.col("node").alias("seller_id"), "group_id", "members", "weight"))
