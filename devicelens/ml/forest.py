"""Random forests of Gini trees without a depth limit, grown as parallel tasks.

Rows with equal features collapse into one row of class counts. While these rows fit a task, each task grows whole
trees, all nodes of a level at a time. A larger training set is left to pyspark.ml's forest, which spreads each tree
over the cluster but stops at depth 30.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TASK_ROWS = 100_000  # collapsed rows that one task may hold
GROUPS = 64  # most tasks that share the trees


@dataclass
class Tree:
    """Nodes in order of growth: split feature (-1 in a leaf), threshold, left child (the right one follows), class shares."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows):
            at = node[rows]
            inner = self.feature[at] >= 0
            rows, at = rows[inner], at[inner]
            node[rows] = self.child[at] + (x[rows, self.feature[at]] >= self.threshold[at])
        return self.shares[node]


def grow_tree(x: np.ndarray, counts: np.ndarray, rng: np.random.Generator, tries: int) -> tuple[Tree, np.ndarray]:
    """A tree for rows that stand for ``counts`` rows of each class, and the summed gain of each feature.

    A node takes the best split of ``tries`` random features that have any, until it holds one class or one row.
    """
    used = counts.any(axis=1)
    x, counts = x[used], counts[used].astype(float)
    sorted_rows = [np.argsort(column, kind="stable") for column in x.T]
    node = np.zeros(len(x), np.int64)  # within the level; -1 once in a leaf
    rows = np.arange(len(x))  # those not in a leaf yet
    levels, gains, nodes, width = [], np.zeros(x.shape[1]), 0, 1
    while width:
        mine = node[rows]
        totals = np.stack([np.bincount(mine, c, width) for c in counts[rows].T], axis=1)
        weight = totals.sum(axis=1)
        base = (totals ** 2).sum(axis=1) / weight
        best = np.full((x.shape[1], width), -np.inf)
        threshold = np.zeros((x.shape[1], width))
        before = np.cumsum(totals, axis=0) - totals
        for f, order in enumerate(sorted_rows):
            order = sorted_rows[f] = order[node[order] >= 0]
            order = order[np.argsort(node[order], kind="stable")]
            at, value = node[order], x[order, f]
            ends = np.flatnonzero((at[1:] == at[:-1]) & (value[1:] > value[:-1]))
            if not len(ends):
                continue
            owner = at[ends]
            left = np.cumsum(counts[order], axis=0)[ends] - before[owner]
            right = totals[owner] - left
            score = (left ** 2).sum(axis=1) / left.sum(axis=1) + (right ** 2).sum(axis=1) / right.sum(axis=1)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            top = np.repeat(np.maximum.reduceat(score, starts), np.diff(np.append(starts, len(score))))
            first = np.flatnonzero(score == top)
            first = first[np.flatnonzero(np.diff(owner[first], prepend=-1))]
            best[f, owner[first]] = score[first]
            threshold[f, owner[first]] = (value[ends[first]] + value[ends[first] + 1]) / 2
        # Features stand in random order; those without a split do not count as tries.
        lottery = np.where(np.isfinite(best), rng.random(best.shape), np.inf)
        drawn = np.argsort(np.argsort(lottery, axis=0), axis=0) < tries
        feature = np.where(drawn, best, -np.inf).argmax(axis=0)
        at = np.arange(width)
        split = np.isfinite(best[feature, at]) & (base < weight * (1 - 1e-12))
        np.add.at(gains, feature[split], (best[feature, at] - base)[split])
        children = np.where(split, nodes + width + 2 * (np.cumsum(split) - 1), 0)
        levels.append((np.where(split, feature, -1), threshold[feature, at], children, totals / weight[:, None]))
        right = x[rows, feature[mine]] >= threshold[feature[mine], mine]
        node[rows] = np.where(split[mine], children[mine] - nodes - width + right, -1)
        rows = rows[node[rows] >= 0]
        nodes, width = nodes + width, 2 * int(split.sum())
    return Tree(*(np.concatenate(part) for part in zip(*levels))), gains


class RandomForest:
    """Bootstrapped trees that try sqrt(d) features per split; class probabilities are the mean of the leaves' shares.

    Without ``keep_trees`` the model only has importances, for forests too large to ship.
    """

    def __init__(self, num_trees=10, seed=0, bootstrap=True, keep_trees=True):
        self.num_trees, self.seed, self.bootstrap, self.keep_trees = num_trees, seed, bootstrap, keep_trees

    def fit(self, df: DataFrame, feature_cols: Sequence[str], label_col="label") -> "RandomForestModel | SparkForestModel":
        feature_cols = list(feature_cols)
        K = df.agg(F.max(label_col)).first()[0] + 1
        rows = df.groupBy(F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("x")) \
            .agg(F.array(*[F.count_if(F.col(label_col) == k) for k in range(K)]).alias("counts")).cache()
        if rows.count() > TASK_ROWS:
            rows.unpersist()
            return _fit_on_cluster(df, feature_cols, label_col, self.num_trees, self.seed, self.bootstrap)
        groups = min(self.num_trees, GROUPS)
        d, trees, seed, bootstrap, keep = len(feature_cols), self.num_trees, self.seed, self.bootstrap, self.keep_trees

        types = {"number": T.LongType(), "gains": T.ArrayType(T.DoubleType()), "feature": T.ArrayType(T.LongType()),
                 "threshold": T.ArrayType(T.DoubleType()), "child": T.ArrayType(T.LongType()), "shares": T.ArrayType(T.DoubleType())}
        schema = T.StructType([T.StructField(name, kind) for name, kind in types.items()])

        def grow(table: pa.Table) -> pa.Table:
            x = np.array(table["x"].to_pylist()).reshape(-1, d)
            counts = np.array(table["counts"].to_pylist()).reshape(-1, K)
            order = np.lexsort(x.T)  # the same trees however the rows arrive
            x, counts = x[order], counts[order]
            out = []
            for number in range(table["group"][0].as_py(), trees, groups):
                rng = np.random.default_rng([seed, number])
                drawn = rng.multinomial(counts.sum(), counts.ravel() / counts.sum()).reshape(counts.shape) if bootstrap else counts
                tree, gains = grow_tree(x, drawn, rng, max(1, math.isqrt(d)))
                parts = [tree.feature, tree.threshold, tree.child, tree.shares.ravel()] if keep else [[], [], [], []]
                out.append({"number": number, "gains": gains, **dict(zip(("feature", "threshold", "child", "shares"), parts))})
            return pa.Table.from_pylist(out, schema=to_arrow_schema(schema))

        spread = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(4 * groups, "group")
        found = sorted(spread.groupBy("group").applyInArrow(grow, schema).collect(), key=lambda r: r["number"])
        rows.unpersist()
        grown = [Tree(np.array(r["feature"]), np.array(r["threshold"]), np.array(r["child"]), np.reshape(r["shares"], (-1, K)))
                 for r in found] if keep else []
        return RandomForestModel(feature_cols, K, grown, np.array([r["gains"] for r in found]))


class RandomForestModel:
    def __init__(self, feature_cols: list[str], num_classes: int, trees: list[Tree], gains: np.ndarray):
        self.feature_cols, self.num_classes, self.trees, self.gains = feature_cols, num_classes, trees, gains

    def importances(self, num_trees: int | None = None) -> np.ndarray:
        """Mean over the first trees of each tree's share of gain by feature; trees without a split do not count."""
        gains = self.gains[:num_trees]
        totals = gains.sum(axis=1, keepdims=True)
        mean = (gains / np.where(totals > 0, totals, 1)).sum(axis=0)
        return mean / mean.sum() if mean.sum() else mean

    @property
    def feature_importances(self) -> np.ndarray:
        return self.importances()

    def transform(self, df: DataFrame, out_col: str = "probs", num_classes: int | None = None) -> DataFrame:
        """Add class probabilities; classes that no training row had get 0."""
        columns, trees, K = self.feature_cols, self.trees, num_classes or self.num_classes

        def score(frames):
            for frame in frames:
                x = frame[columns].to_numpy(dtype=float)
                shares = sum(tree.predict(x) for tree in trees) / len(trees)
                frame[out_col] = list(np.pad(shares, ((0, 0), (0, K - shares.shape[1]))))
                yield frame
        return df.mapInPandas(score, T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))]))


def _fit_on_cluster(df: DataFrame, feature_cols: list[str], label_col: str, num_trees: int, seed: int, bootstrap: bool) -> "SparkForestModel":
    """pyspark.ml's forest; every distinct value of a feature can be a split, so there are as many bins as values."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features", handleInvalid="keep")
    most = max(df.agg(*[F.countDistinct(c) for c in feature_cols]).first())
    forest = RandomForestClassifier(featuresCol="_features", labelCol=label_col, numTrees=num_trees, maxDepth=30,
                                    maxBins=max(2, most + 1), impurity="gini", featureSubsetStrategy="sqrt",
                                    bootstrap=bootstrap, seed=seed, minInstancesPerNode=1)
    data = assembler.transform(df.select(*feature_cols, F.col(label_col).cast("double").alias(label_col)))
    return SparkForestModel(assembler, forest.fit(data))


class SparkForestModel:
    """The same interface over a model of pyspark.ml."""

    def __init__(self, assembler: VectorAssembler, model):
        self.assembler, self.model = assembler, model

    def importances(self, num_trees: int | None = None) -> np.ndarray:
        trees = [tree.featureImportances.toArray() for tree in self.model.trees[:num_trees]]
        mean = np.sum(trees, axis=0)
        return mean / mean.sum() if mean.sum() else mean

    @property
    def feature_importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def transform(self, df: DataFrame, out_col: str = "probs", num_classes: int | None = None) -> DataFrame:
        out = self.model.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred") \
            .transform(self.assembler.transform(df))
        probs = vector_to_array(F.col("_prob"))
        if num_classes:
            probs = F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda i: F.coalesce(F.get(probs, i), F.lit(0.0)))
        return out.select(*df.columns, probs.alias(out_col))
