"""Model invariants on small hand-built data."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from devicelens.ml import boosting
from devicelens.ml.boosting import BoostedTreesModel, MulticlassBoostedTrees, fit_together
from devicelens.ml.folds import stratified_folds
from devicelens.ml.pca import CenteredPCA
from devicelens.ml.selection import keep_important


def _toy(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 6, n)
    x2 = rng.integers(0, 40, n)
    y = np.where(x1 < 2, 0, np.where(x2 > 20, 1, 2))
    flip = rng.random(n) < 0.2
    y = np.where(flip, rng.integers(0, 3, n), y)
    rows = [(int(a), int(b), int(c)) for a, b, c in zip(x1, x2, y)]
    return spark.createDataFrame(rows, "x1 int, x2 int, label int"), rows


def test_boosting_equal_features_equal_scores_and_save_load(spark, scratch_dir):
    df, _ = _toy(spark, n=200, seed=1)
    model = MulticlassBoostedTrees(num_stages=3, learning_rate=0.3, min_leaf=5).fit(df, ["x1", "x2"], 3)
    x = np.array([[1, 5], [1, 5], [4, 30], [-1, 99]], dtype=float)
    p = model.predict_proba(x)
    assert np.allclose(p[0], p[1]) and np.allclose(p.sum(axis=1), 1)
    model.save(f"{scratch_dir}/gbt", spark)
    again = BoostedTreesModel.load(f"{scratch_dir}/gbt", spark)
    assert np.abs(again.predict_proba(x) - p).max() <= 1e-12


def test_min_leaf_is_respected(spark):
    df, _ = _toy(spark, n=300, seed=2)
    model = MulticlassBoostedTrees(num_stages=2, min_leaf=60).fit(df, ["x1", "x2"], 3)
    for stage in model.trees:
        for tree in stage:
            assert len(tree.leaves) <= 300 // 60


def test_stratified_folds_sizes(spark):
    rows = [(str(i), "A" if i % 3 else "B", i) for i in range(31)]
    df = spark.createDataFrame(rows, "device_id string, grp string, _ord long")
    got = stratified_folds(df).groupBy("grp", "fold").count().collect()
    sizes = {(r.grp, r.fold): r["count"] for r in got}
    for g in ("A", "B"):
        n = sizes[(g, 0)] + sizes[(g, 1)]
        assert sizes[(g, 0)] == math.ceil(n / 2)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    pca = CenteredPCA().fit(df, ["a", "b", "c"])
    got = np.array([[r.pc1, r.pc2, r.pc3] for r in pca.transform(df).collect()])
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    vecs = vecs[:, np.argsort(-vals)]
    for j in range(3):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    assert np.allclose(got, (x - x.mean(axis=0)) @ vecs, atol=1e-8)


def test_keep_important():
    assert keep_important([0.5, 0.1, 0.4]) == [0, 2]
    assert keep_important([1.0]) == [0]


def test_boosting_splits_between_any_two_of_many_values(spark):
    df = spark.range(6000).select(F.col("id").cast("int").alias("x"), (F.col("id") > 3456).cast("int").alias("label"))
    model = MulticlassBoostedTrees(num_stages=1, max_depth=1).fit(df, ["x"], 2)
    assert [tree.splits[0][1] for tree in model.trees[0]] == [3456.5, 3456.5]


def test_boosting_fits_grown_together_equal_separate_ones(spark):
    first, _ = _toy(spark, n=300, seed=3)
    second, _ = _toy(spark, n=200, seed=4)
    candidates = [MulticlassBoostedTrees(num_stages=3, learning_rate=rate, min_leaf=leaf, checkpoint_interval=2)
                  for rate, leaf in ((0.3, 1), (0.1, 20))]
    x = np.array([[a, b] for a in range(6) for b in range(40)], dtype=float)
    for df, models in zip((first, second), fit_together([first, second], candidates, ["x1", "x2"], 3)):
        for candidate, model in zip(candidates, models):
            assert np.allclose(model.predict_proba(x), candidate.fit(df, ["x1", "x2"], 3).predict_proba(x), atol=1e-12)


def test_boosting_in_tasks_equals_boosting_by_levels(spark, monkeypatch):
    first, _ = _toy(spark, n=300, seed=5)
    second, _ = _toy(spark, n=200, seed=6)
    candidates = [MulticlassBoostedTrees(num_stages=3, learning_rate=0.3, track_loss=True, features=names)
                  for names in (None, ("x2",))]
    in_tasks = fit_together([first, second], candidates, ["x1", "x2"], 3)
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    by_levels = fit_together([first, second], candidates, ["x1", "x2"], 3)
    x = np.array([[a, b] for a in range(6) for b in range(40)], dtype=float)
    for a, b in zip(sum(in_tasks, []), sum(by_levels, [])):
        assert np.allclose(a.predict_proba(x), b.predict_proba(x), atol=1e-12)
        assert np.allclose(a.train_loss, b.train_loss) and len(a.train_loss) == 4
    assert in_tasks[0][1].feature_importances.tolist() == [0, 1]
    with pytest.raises(ValueError, match="x9"):
        fit_together([first], [MulticlassBoostedTrees(features=("x9",))], ["x1", "x2"], 3)


def newton_logistic(x, sign, C):
    """The optimum of one class against the rest, by dense Newton steps."""
    full, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    penalty = np.append(np.ones(x.shape[1]), 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-full @ w))
        w -= np.linalg.solve(np.diag(penalty) + C * (full.T * (p * (1 - p))) @ full, penalty * w + C * full.T @ (p - (sign > 0)))
    return w


def test_boosting_of_sorted_rows_finds_the_splits_of_a_pass():
    """A task that holds all rows sorts them once; ties between features and between values end the same way."""
    rng = np.random.default_rng(8)
    brand = rng.integers(0, 9, 600)
    x = np.unique(np.stack([brand, brand * 10 + rng.integers(0, 10, 600), rng.normal(size=600).round(2)], axis=1), axis=0)
    w = rng.integers(0, 3, (len(x), 4)).astype(float)
    w[:, 0] += 1
    fit = boosting._Fit(0, MulticlassBoostedTrees(min_leaf=5), [0.0] * 4, w.sum(), frozenset({0, 1, 2}))
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(x), np.int32)), *map(boosting._lists, (x, w, np.zeros((len(x), 4))))],
                                       names=["data", "x", "w", "s"])
    rows = boosting._SortedRows(x, w, fit.features)
    rows.set_probabilities(np.full((4, len(x)), 0.25))

    def splits(growing, level):
        sums = pa.Table.from_batches(boosting._sums([fit], 0, growing, level, 4)([batch]))
        sums = sums.sort_by([(c, "ascending") for c in ("fit", "f", "node", "v")]).combine_chunks()
        found = boosting._read_splits([r for b in boosting._choose([5], 4)(sums.to_batches()) for r in b.to_pylist()], [fit], 4)
        assert found == rows.best_splits(growing[0], level, 5)
        return found
    boosting._grow_stage(splits, [fit], 4)
    assert any(len(tree.splits) > 3 for tree in fit.stages[0])


def test_rows_counted_by_value_give_the_sums_of_sorted_rows():
    rng = np.random.default_rng(3)
    n, width, V = 3_000, 4, 40
    rows = boosting._SortedRows(rng.integers(0, V, (n, 1)).astype(float), rng.integers(1, 9, (n, 2)).astype(float), frozenset([0]))
    rows.set_probabilities(rng.random((2, n)))
    order, place, values = rows.sorted[0]
    ends = np.sort(rng.integers(0, width + 1, n))[rng.permutation(n)].astype(np.uint16)  # the last number stands for closed nodes
    same = (1, ends, (ends < width).sum(), order, place, width, len(values))
    for counted, by_order in zip(rows._counted_sums(*same), rows._sorted_sums(*same), strict=True):
        assert counted.tolist() == by_order.tolist()  # to the last digit, so that ties fall alike
