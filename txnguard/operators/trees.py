"""Decision trees as flat arrays: explaining a forest's probabilities, and isolation trees for unlabelled rows.

The number of nodes follows from the tree settings, not from the data, so the arrays fit into every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.sinks.files import write_parquet

NODES = "tree int, node int, feature int, threshold double, below int, above int, value double"


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees.  A row goes to ``below`` if its ``feature`` is at most the ``threshold``; leaves have feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> Trees:
        """From a table of :data:`NODES`, in which nodes are numbered within their tree and 0 is the root."""
        found = nodes.toPandas().sort_values(["tree", "node"], ignore_index=True)
        place = pd.Series(found.index, pd.MultiIndex.from_frame(found[["tree", "node"]]))
        below, above = (place.reindex(pd.MultiIndex.from_arrays([found["tree"], found[side]])).fillna(-1).to_numpy(np.int64)
                        for side in ("below", "above"))
        return cls(found.index[found["node"] == 0].to_numpy(), found["feature"].to_numpy(), found["threshold"].to_numpy(float),
                   below, above, found["value"].to_numpy(float))

    def steps(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Takes all rows of ``x`` through all trees, one step at a time: the rows that move, the features that are tested and
        by how much the value changes."""
        for root in self.roots:
            rows, at = np.arange(len(x)), np.full(len(x), root)
            while True:
                inner = self.feature[at] >= 0
                rows, at = rows[inner], at[inner]
                if not len(rows):
                    break
                tested = self.feature[at]
                reached = np.where(x[rows, tested] <= self.threshold[at], self.below[at], self.above[at])
                yield rows, tested, self.value[reached] - self.value[at]
                at = reached


def forest_trees(spark: SparkSession, model_path: str) -> Trees:
    """The trees of a saved pipeline's forest; a node's value is the fraud share of the training rows that reached it."""
    nodes = spark.read.parquet(f"{model_path}/stages/*RandomForestClassifier*/data").select(F.col("treeID").alias("tree"), "nodeData.*")
    inner, stats = F.col("leftChild") >= 0, F.col("impurityStats")
    return Trees.from_nodes(nodes.select(
        "tree", F.col("id").alias("node"), F.when(inner, F.col("split.featureIndex")).otherwise(-1).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), F.col("leftChild").alias("below"),
        F.col("rightChild").alias("above"), (stats[1] / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)).alias("value")))


def contributions(trees: Trees, features: Column) -> Column:
    """How much each of the ``features`` (an array, as the trees see them) raises or lowers a row's value.

    Each step's change of value belongs to the feature that is tested.  The changes are averaged over the trees; with the
    roots' average value they add up to the forest's result.
    """
    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.tolist()) if len(rows) else np.zeros((0, 1))
        out = np.zeros(x.shape)
        for moved, tested, change in trees.steps(x):
            out[moved, tested] += change
        return pd.Series(list(out / len(trees.roots)), dtype="object")

    return explain(features)


def _expected_depth(n: int) -> float:
    """The average depth at which a search in a random tree over ``n`` rows ends."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_isolation_trees(x: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 42) -> pd.DataFrame:
    """Trees that cut at random features and thresholds until rows stand alone, as a table of :data:`NODES`.

    Each tree gets ``rows`` of ``x``.  A leaf's value is its depth, and what more cuts would add if it holds several rows.
    """
    rng, out = np.random.default_rng(seed), []
    rows = min(rows, len(x))
    for tree in range(trees):
        waiting, count = [(0, 0, x[rng.choice(len(x), rows, replace=False)])], 1
        while waiting:
            node, depth, held = waiting.pop()
            low, high = held.min(0), held.max(0)
            able = np.flatnonzero(high > low)
            if len(held) < 2 or not len(able) or depth >= np.ceil(np.log2(rows)):
                out.append((tree, node, -1, None, -1, -1, depth + _expected_depth(len(held))))
                continue
            feature = int(rng.choice(able))
            threshold = min(rng.uniform(low[feature], high[feature]), np.nextafter(high[feature], low[feature]))
            out.append((tree, node, feature, float(threshold), count, count + 1, 0.0))
            inside = held[:, feature] <= threshold
            waiting += [(count, depth + 1, held[inside]), (count + 1, depth + 1, held[~inside])]
            count += 2
    return pd.DataFrame(out, columns=[c.split()[0] for c in NODES.split(", ")])


#: Features are held within this size, so that thresholds between them are finite.
LARGEST = 1e150


def fit_isolation(rows: DataFrame, path: str, sample: int = 25_600) -> str:
    """Learns what is usual from ``rows`` (features, an array without nulls) and saves the trees under ``path``.

    The trees share at most ``sample`` rows, those first in the order of a hash of their features, so nothing but the
    features decides which rows are chosen.
    """
    chosen = rows.select("features").orderBy(F.xxhash64("features"), "features").limit(sample).toPandas()["features"]
    nodes = grow_isolation_trees(np.clip(np.stack(chosen.tolist()), -LARGEST, LARGEST)) if len(chosen) else pd.DataFrame(
        [(0, 0, -1, None, -1, -1, 0.0)], columns=[c.split()[0] for c in NODES.split(", ")])
    return write_parquet(rows.sparkSession.createDataFrame(nodes.astype({"threshold": float}), NODES), path)


def anomaly_score(spark: SparkSession, path: str, features: Column, rows: int = 256) -> Column:
    """How unusual rows are, in [0, 1], by the trees saved under ``path``: unusual rows are soon alone."""
    trees = Trees.from_nodes(spark.read.parquet(path))
    usual = _expected_depth(rows) * len(trees.roots)

    @F.pandas_udf("double")
    def score(arrays: pd.Series) -> pd.Series:
        x = np.clip(np.stack(arrays.tolist()), -LARGEST, LARGEST) if len(arrays) else np.zeros((0, 1))
        depth = np.full(len(x), trees.value[trees.roots].sum())
        for moved, _, change in trees.steps(x):
            depth[moved] += change
        return pd.Series(2.0 ** (-depth / usual))

    return score(features)
