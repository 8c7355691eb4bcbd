"""Random forests grown from counts of binned rows.

Trees follow the rules of Spark ML's forest: every tree has its own bootstrap
sample, every node its own choice of features, and splits lie between at most
32 bins. Spark ML visits each row once for each tree and level, which takes
long with hundreds of trees. Here rows with the same bins and label are one
row with a count, Spark deals them to tasks, and a task counts all its rows for
one tree after the other. The counts are added up by tree, where splits are chosen.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.models import prepare
from marketlens.models.sampled_trees import BINS, PURE, SampledTree, impurity, joined, split_points

# Tasks get this module's code with their functions, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that split points are taken from at most, about; all rows are counted between them.
SPLIT_POINT_ROWS = 100_000
# Rows of a block at most, about. A tree's sample is drawn block by block.
BLOCK_ROWS = 200_000
# Rows that a task handles at a time, so that they stay in the processor's cache.
PART_ROWS = 16_384
BIN_BITS = 5
# The chance that a row is drawn at most 0, 1, 2... times.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# How many times a row is drawn, for equal cells of [0, 1), so that most draws are looked up; -1 where a cell has several answers.
EDGES = np.searchsorted(POISSON, np.arange(4097) / 4096, side="right")
POISSON_CELLS = np.where(EDGES[:-1] == EDGES[1:], EDGES[:-1], -1.0)


def binned(points: list[np.ndarray], inputs: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows into one number each: the label above the bins of all inputs."""
    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            bins = rows["label"].to_numpy().astype(np.int64)
            for column, between in zip(inputs, points):
                bins = (bins << BIN_BITS) + np.searchsorted(between, rows[column].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bins)], names=["bins"])
    return to_bins


def drawn_times(drawn: np.ndarray) -> np.ndarray:
    """How many times rows are in a bootstrap sample, by a number in [0, 1) drawn for each."""
    times = POISSON_CELLS[(drawn * len(POISSON_CELLS)).astype(np.int64)]
    unsure = np.flatnonzero(times < 0)
    times[unsure] = np.searchsorted(POISSON, drawn[unsure], side="right")
    return times


def next_nodes(point: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For each node and labelled bin the place of the next node, negative if that is closed."""
    right = np.tile(np.arange(BINS), 2) > point[:, None]
    return (np.where(right, to[1::2, None], to[::2, None]) * (2 * BINS)).ravel()


def counted(shared, features: int, seed: int, shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts a block's rows by open node, chosen feature, label and bin, for every tree of the task's share.

    A bootstrap sample holds each row a Poisson(1) number of times, hence n equal rows Poisson(n) times.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        block, share = divmod(rows["task"][0].as_py(), shares)
        bins, pairs = rows["bins"].to_numpy(), rows["pairs"].to_numpy()
        order = np.argsort(bins)  # samples do not depend on the order of rows
        bins, pairs = bins[order], pairs[order]
        labels = (bins >> (BIN_BITS * features)) * BINS
        # A row's labelled bins: BINS is added to the bins of rows with label 1.
        codes = np.stack([((bins >> (BIN_BITS * f)) & (BINS - 1)) + labels for f in reversed(range(features))], axis=1).astype(np.uint8)
        parts = []
        for part in np.split(np.arange(len(pairs)), range(PART_ROWS, len(pairs), PART_ROWS)):
            several = np.flatnonzero(pairs[part] > 1)
            parts.append((codes[part].ravel(), len(part), several, pairs[part][several]))
        for number, steps, choices in shared.value[share::shares]:
            random, size = np.random.default_rng([seed, number, block]), 2 * BINS * choices.shape[1]
            counts = np.zeros((len(choices), size))
            # Nodes are numbered in steps of 2 * BINS, so that a node and a labelled bin add up to a place in these.
            walk = [(feature.repeat(2 * BINS), next_nodes(point, to), to.min() < 0) for feature, point, to in steps]
            looked_at = choices.repeat(2 * BINS, axis=1)
            for codes, length, several, copies in parts:
                times = drawn_times(random.random(length))
                times[several] = random.poisson(copies)
                row = np.flatnonzero(times > 0)
                first, weights, node = row * features, times[row], np.zeros(len(row), dtype=np.int64)
                for feature, to, closes in walk:
                    node = to[node + codes[first + feature[node]]]
                    if closes:
                        stays = np.flatnonzero(node >= 0)
                        node, first, weights = node[stays], first[stays], weights[stays]
                for total, choice in zip(counts, looked_at):
                    total += np.bincount(node + codes[first + choice[node]], weights, size)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([counts.ravel()])], names=["tree", "counts"])
    return count


def chosen(choices: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up a tree's counts; for each open node: the largest gain, the choice and point that give it, and the labels in all and left of it."""
    def choose(rows: pa.Table) -> pa.Table:
        counts = sum(c.values.to_numpy() for c in rows["counts"]).reshape(choices, -1, 2, BINS).transpose(2, 1, 0, 3)
        totals, left = counts[:, :, 0].sum(axis=2), counts.cumsum(axis=3)[..., :-1]
        right = totals[:, :, None, None] - left
        n, n_left, n_right = np.maximum(totals.sum(axis=0), 1)[:, None, None], left.sum(axis=0), right.sum(axis=0)
        gains = impurity(*totals)[:, None, None] - n_left / n * impurity(*left) - n_right / n * impurity(*right)
        gains = np.where((n_left == 0) | (n_right == 0), 0.0, gains).reshape(len(n), -1)
        best, nodes = gains.argmax(axis=1), np.arange(len(n))
        splits = [gains[nodes, best], *np.divmod(best, BINS - 1), *totals, *left.reshape(2, len(n), -1)[:, nodes, best]]
        return pa.table({"tree": rows["tree"][:1], "splits": pa.array([np.concatenate(splits)])})
    return choose


class GrowingTree:
    """A tree with the nodes of its last level still open."""

    def __init__(self, number: int, features: int, choices: int, seed: int):
        self.number, self.features, self.choices = number, features, choices
        self.random = np.random.default_rng([seed, number])
        self.steps, self.levels, self.counts, self.size = [], [], [], 1
        self.open(np.zeros(1, dtype=np.int64))

    def open(self, places: np.ndarray) -> None:
        """Open the nodes at these places of the tree, each with its choice of features."""
        self.opened = places
        every = np.tile(np.arange(self.features), (len(places), 1))
        self.chosen = self.random.permuted(every, axis=1)[:, :self.choices].T.copy()

    def split(self, splits: np.ndarray) -> None:
        """Split the open nodes that gain by it, and open those of their children that hold both labels."""
        gain, choice, point, *counts = splits.reshape(7, -1)
        totals, left = np.stack(counts[:2]), np.stack(counts[2:])
        if not self.counts:
            self.counts.append(totals)
        feature, point = self.chosen[choice.astype(np.int64), np.arange(len(gain))], point.astype(np.int64)
        at = np.flatnonzero(gain > 0)
        children = np.stack([left[:, at], (totals - left)[:, at]], axis=2).reshape(2, -1)
        impure = impurity(*children) > PURE
        to = np.full((len(gain), 2), -1)
        to[at] = np.where(impure, np.cumsum(impure) - 1, -1).reshape(-1, 2)
        self.steps.append((feature, point, to.ravel()))
        self.levels.append((self.opened[at], feature[at], point[at], self.size + 2 * np.arange(len(at)), gain[at] * totals[:, at].sum(axis=0)))
        self.counts.append(children)
        self.open(self.size + np.flatnonzero(impure))
        self.size += 2 * len(at)


def grow_forest(train: DataFrame, inputs: list[str], trees: int, max_depth: int, seed: int, tasks: int) -> list[SampledTree]:
    """Grow trees on all rows of ``train``, which have a ``label`` of 0 or 1 and complete ``inputs``.

    The trees depend on the rows and the seed, not on the rows' order, the cluster or the number of ``tasks``.
    """
    spark, features, choices = train.sparkSession, len(inputs), math.ceil(math.sqrt(len(inputs)))
    n, usable = train.agg(F.count("*"), F.count_if(F.col("label").isin(0, 1))).first()
    if not n or usable < n:
        raise ValueError("trees need labelled pairs, all with label 0 or 1")
    rows = prepare.spread(train).select("label", *[F.col(c).cast("double").alias(c) for c in inputs])
    some = train.where(prepare.pair_uniform(seed, "split points") < SPLIT_POINT_ROWS / n).select(rows.columns[1:]).toArrow()
    points = [split_points(some[c].to_numpy().astype(np.float64), BINS - 1) for c in inputs]
    blocks = math.ceil(n / BLOCK_ROWS)
    shares = min(trees, math.ceil(tasks / blocks))
    task = (F.pmod(F.xxhash64("bins"), F.lit(blocks)) * shares + F.col("share")).cast("int")
    dealt = (rows.mapInArrow(binned(points, inputs), "bins bigint").groupBy("bins").agg(F.count("*").alias("pairs"))
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).select("bins", "pairs", task.alias("task"))
             .repartitionById(blocks * shares, F.col("task")).persist())
    growing = [GrowingTree(t, features, choices, seed) for t in range(trees)]
    try:
        for _ in range(max_depth):
            unfinished = [(t.number, t.steps, t.chosen) for t in growing if len(t.opened)]
            if not unfinished:
                break
            shared = spark.sparkContext.broadcast(unfinished)
            splits = (dealt.mapInArrow(counted(shared, features, seed, shares), "tree int, counts array<double>")
                      .repartition(tasks, "tree").groupBy("tree").applyInArrow(chosen(choices), "tree int, splits array<double>").toArrow())
            for number, found in zip(splits["tree"].to_pylist(), splits["splits"]):
                growing[number].split(found.values.to_numpy())
            shared.unpersist()
    finally:
        dealt.unpersist()
    return [joined(t.levels, np.concatenate(t.counts, axis=1), points, list(range(features)), features) for t in growing]
