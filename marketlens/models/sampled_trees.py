"""Decision trees that each see their own features and their own rows.

Spark ML's forest draws features for every node and one share of rows for all
trees, and a separate fit for every tree is a long chain of small jobs. Here
Spark deals each tree's rows to a group, and the group grows its tree at once.
Trees follow Spark ML's rules: at most 32 bins for a feature, Gini impurity,
and leaves beside each other that predict the same label are one leaf.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks get this module's code with their functions, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
PURE = 1e-15

TREE_SCHEMA = "tree int, feature array<tinyint>, value array<double>, left array<int>, importances array<double>"


@dataclass
class SampledTree:
    """A tree as arrays over its nodes, from the root down.

    A node with a ``feature`` sends rows up to ``value`` to the node ``left``
    and others to the next one. A leaf has feature -1, and ``value`` is its
    share of label 1.
    """

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    importances: np.ndarray

    # These two are named as in Spark ML's models.
    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.importances)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of both labels to rows with a vector of ``features``."""
        one = voted([self], rows, vector_to_array("features"))
        return rows.withColumn("probability", array_to_vector(F.array(1.0 - one, one)))

    def probability_of_one(self, values: np.ndarray) -> np.ndarray:
        """The share of label 1 in the leaf of each row of ``values``."""
        node = np.zeros(len(values), dtype=np.int64)
        moving = np.arange(len(values))
        while len(moving):
            at = node[moving]
            inner = self.feature[at] >= 0
            moving, at = moving[inner], at[inner]
            node[moving] = self.left[at] + (values[moving, self.feature[at]] > self.value[at])
        return self.value[node]


def split_points(values: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` points between distinct values, with about as many rows between each two."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) <= most:
        return between
    stride = len(values) / (most + 1)
    seen, target, chosen = np.cumsum(counts), stride, []
    for i in range(len(between)):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(i)
            target += stride
    return between[chosen]


def impurity(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    rows = np.maximum(zeros + ones, 1)
    return 1.0 - (zeros / rows) ** 2 - (ones / rows) ** 2


def _best_splits(node: np.ndarray, codes: np.ndarray, rows: np.ndarray, totals: np.ndarray,
                 points: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node: the largest gain, and the feature and split point that give it, the first if several do."""
    nodes, (zeros, ones) = totals.shape[1], totals[:, :, None]
    gain, feature, point = np.zeros(nodes), np.full(nodes, -1), np.zeros(nodes, dtype=np.int64)
    whole = impurity(zeros, ones)
    for f, code in enumerate(codes):
        if not len(points[f]):
            continue
        bins = len(points[f]) + 1
        left0, left1 = (np.bincount(node * bins + code, weights=w, minlength=nodes * bins).reshape(nodes, bins)
                        .cumsum(axis=1)[:, :-1] for w in rows)
        right0, right1 = zeros - left0, ones - left1
        left, right = left0 + left1, right0 + right1
        gains = (whole - left / (zeros + ones) * impurity(left0, left1)
                 - right / (zeros + ones) * impurity(right0, right1))
        gains[(left == 0) | (right == 0)] = 0.0
        best = gains.argmax(axis=1)
        best_gain = gains[np.arange(nodes), best]
        better = best_gain > gain
        gain[better], feature[better], point[better] = best_gain[better], f, best[better]
    return gain, feature, point


def grow_tree(values: np.ndarray, labels: np.ndarray, subset: list[int], max_depth: int) -> SampledTree:
    """Grow a tree over the features of ``subset``, level by level, until no split gains anything."""
    points = [split_points(values[:, f], min(BINS, len(labels)) - 1) for f in subset]
    codes = np.stack([np.searchsorted(p, values[:, f]) for p, f in zip(points, subset)])
    # Rows in the same bins stay together in every node, so they are counted once.
    # A bin takes 5 bits, so that those of up to 12 features fit into one number.
    _, first, same = np.unique(sum(code << (5 * i) for i, code in enumerate(codes)), return_index=True, return_inverse=True)
    codes = codes[:, first]
    rows = np.stack([np.bincount(same, weights=labels == label, minlength=len(first)) for label in (0, 1)])

    node = np.zeros(len(first), dtype=np.int64)  # the open node of each row
    totals = rows.sum(axis=1, keepdims=True)
    levels, counts, size = [], [totals], 1
    opened = np.zeros(1, dtype=np.int64)  # the places of the open nodes in the tree
    for _ in range(max_depth):
        gain, feature, point = _best_splits(node, codes, rows, totals, points)
        split = np.flatnonzero(gain > 0)
        if not len(split):
            break
        child = np.full(len(gain), -1)
        child[split] = 2 * np.arange(len(split))
        levels.append((opened[split], feature[split], point[split], size + child[split], gain[split] * totals[:, split].sum(axis=0)))
        goes_on = child[node] >= 0
        node, rows, codes = node[goes_on], rows[:, goes_on], codes[:, goes_on]
        node = child[node] + (codes[feature[node], np.arange(len(node))] > point[node])
        totals = np.stack([np.bincount(node, weights=w, minlength=2 * len(split)) for w in rows])
        counts.append(totals)
        impure = impurity(*totals) > PURE
        opened = size + np.flatnonzero(impure)
        size += 2 * len(split)
        goes_on = impure[node]
        node = (np.cumsum(impure) - 1)[node[goes_on]]
        rows, codes, totals = rows[:, goes_on], codes[:, goes_on], totals[:, impure]
        if not len(opened):
            break
    return joined(levels, np.concatenate(counts, axis=1), points, subset, values.shape[1])


def joined(levels: list[tuple], counts: np.ndarray, points: list[np.ndarray], subset: list[int], features: int) -> SampledTree:
    """The tree of all levels, in which leaves of one parent with the same prediction became that parent."""
    size = counts.shape[1]
    feature, left, value = np.full(size, -1, dtype=np.int8), np.zeros(size, dtype=np.int32), np.full(size, np.nan)
    np.divide(counts[1], counts.sum(axis=0), out=value, where=counts.sum(axis=0) > 0)
    predicts_one, kept, importances = counts[1] > counts[0], np.zeros(size, dtype=bool), np.zeros(features)
    inner = []
    for at, f, point, child, weight in reversed(levels):
        stays = (feature[child] >= 0) | (feature[child + 1] >= 0) | (predicts_one[child] != predicts_one[child + 1])
        at, f, point, child = at[stays], f[stays], point[stays], child[stays]
        feature[at], left[at] = np.array(subset)[f], child
        value[at] = [points[i][p] for i, p in zip(f, point)]
        inner.append((at, child, weight[stays]))
    kept[0] = True
    for at, child, weight in reversed(inner):
        reached = kept[at]
        kept[child[reached]] = kept[child[reached] + 1] = True
        np.add.at(importances, feature[at[reached]], weight[reached])
    left = (np.cumsum(kept) - 1)[left]
    return SampledTree(feature[kept], value[kept], left[kept].astype(np.int32), importances / (importances.sum() or 1.0))


def grown(subsets: list[list[int]], inputs: list[str], max_depth: int) -> Callable[[pa.Table], pa.Table]:
    """Turns the rows of one ``tree`` (inputs and ``label_d``) into a row of ``TREE_SCHEMA``."""
    def grow(rows: pa.Table) -> pa.Table:
        number = rows["tree"][0].as_py()
        values = np.stack([rows[c].to_numpy() for c in inputs], axis=1)
        tree = grow_tree(values, rows["label_d"].to_numpy(), subsets[number], max_depth)
        return pa.table({"tree": pa.array([number], pa.int32()), "feature": pa.array([tree.feature], pa.list_(pa.int8())),
                         "value": pa.array([tree.value], pa.list_(pa.float64())), "left": pa.array([tree.left], pa.list_(pa.int32())),
                         "importances": pa.array([tree.importances], pa.list_(pa.float64()))})
    return grow


def trees_of(table: pa.Table) -> dict[int, SampledTree]:
    """The trees of collected rows of ``TREE_SCHEMA`` by number."""
    columns = ["feature", "value", "left", "importances"]
    return {number.as_py(): SampledTree(*(table[c][i].values.to_numpy() for c in columns))
            for i, number in enumerate(table["tree"])}


def voted(trees: list[SampledTree], rows: DataFrame, values: Column, majority: bool = False) -> Column:
    """The mean over the trees of their probability of label 1, or the number of trees where it exceeds 0.5.

    ``values`` is an array of the trees' inputs. Trees that saw no rows are left out.
    """
    shared = rows.sparkSession.sparkContext.broadcast(
        [(t.feature, t.value, t.left, t.importances) for t in trees if not np.isnan(t.value[0])])
    features = len(trees[0].importances)

    def vote(inputs: pa.Array) -> pa.Array:
        values, seeing = inputs.flatten().to_numpy().reshape(-1, features), [SampledTree(*arrays) for arrays in shared.value]
        total = np.zeros(len(values))
        for tree in seeing:
            share = tree.probability_of_one(values)
            total += share > 0.5 if majority else share
        return pa.array(total if majority else total / max(len(seeing), 1))
    return F.arrow_udf(vote, "double")(values)
