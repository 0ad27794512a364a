"""Forests grown in tasks: exact fits, depth, importances, and the same interface above the row limit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from devicelens.ml import forest
from devicelens.ml.forest import RandomForest, grow_tree


def depth(tree, node=0):
    return 0 if tree.feature[node] < 0 else 1 + max(depth(tree, tree.child[node]), depth(tree, tree.child[node] + 1))


def test_a_tree_grows_deeper_than_thirty_levels():
    """Each value outweighs all before it, so that the best split always cuts off the last one."""
    x, counts = np.arange(45.0)[:, None], np.zeros((45, 2))
    counts[np.arange(45), np.arange(45) % 2] = 3.0 ** np.arange(45)
    tree, _ = grow_tree(x, counts, np.random.default_rng(0), 1)
    assert depth(tree) > 30
    assert (tree.predict(x).argmax(axis=1) == np.arange(45) % 2).all()


def test_trees_separate_all_rows_and_split_where_gini_falls_most():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 8, (300, 3)).astype(float)
    x, first = np.unique(x, axis=0, return_index=True)
    y = rng.integers(0, 3, 300)[first]
    counts = np.eye(3)[y]
    tree, gains = grow_tree(x, counts, rng, 3)
    assert (tree.predict(x) == counts).all() and (gains > 0).all()
    gini = lambda part: len(part) - (np.bincount(part, minlength=3) ** 2).sum() / max(len(part), 1)
    ways = [(gini(y[x[:, f] < t]) + gini(y[x[:, f] >= t]), f, t) for f in range(3) for t in np.arange(0.5, 7.5)]
    at_root = gini(y[x[:, tree.feature[0]] < tree.threshold[0]]) + gini(y[x[:, tree.feature[0]] >= tree.threshold[0]])
    assert np.isclose(at_root, min(ways)[0])


@pytest.mark.parametrize("task_rows", [forest.TASK_ROWS, 5])
def test_forest_probabilities_and_importances(spark, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    df = spark.range(400).select((F.col("id") % 40).cast("int").alias("a"), (F.col("id") % 7).alias("b"),
                                 (F.col("id") % 40 >= 13).cast("int").alias("label"))
    model = RandomForest(num_trees=12, seed=3).fit(df, ["a", "b"])
    rows = model.transform(df, num_classes=4).collect()
    probs = np.array([r.probs for r in rows])
    assert np.allclose(probs.sum(axis=1), 1) and not probs[:, 2:].any()
    assert np.mean(probs.argmax(axis=1) == [r.label for r in rows]) > 0.97
    assert model.feature_importances[0] > 0.6 and np.isclose(model.importances(5).sum(), 1)


def test_equal_seeds_give_equal_forests(spark):
    df = spark.range(200).select((F.col("id") % 17).alias("a"), F.hash("id").alias("b"), (F.col("id") % 3).cast("int").alias("label"))
    fit = lambda table, seed: RandomForest(5, seed, keep_trees=False).fit(table, ["a", "b"]).gains
    assert np.array_equal(fit(df, 1), fit(df.repartition(7), 1)) and not np.array_equal(fit(df, 1), fit(df, 2))
