"""Multiclass gradient-boosted trees under softmax loss, fitted with Spark aggregations.

Friedman's multiclass boosting (Algorithm 6 of "Greedy function
approximation", 2001): start from the log class priors, and at every stage
fit one regression tree per class to the residuals y_k - p_k, with Newton
leaf values (K-1)/K * sum(r) / sum(p(1-p)).

How the work is laid out on Spark:

* Rows with the same features are indistinguishable to the model, so they are
  collapsed into one weighted row holding per-class counts.  For brand and
  model codes this shrinks the training set to at most one row per model.
* Trees grow level by level.  Tasks sum residuals and curvatures per (node,
  feature value) of their rows.  One exchange brings these sums together, sorted
  by value; tasks stream over them and return only the best split per node,
  feature and class.  Any two neighbouring values can be split, however many a
  feature has, and no task holds more than a batch of them.
* Several fits share these passes: the class trees of a stage, the candidates
  of a search and the training sets of its folds.  All of them together cost
  stages x depth aggregations.
* Scores are columns of the collapsed rows.  They are written to the
  checkpoint folder every few stages; tasks add the trees grown since then.
* Training sets that collapse to few enough rows for one task need no exchange:
  each fit is a task of its own, which grows all stages by the same steps.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelens.session import ensure_checkpoint_dir

EPS = 1e-15
ROWS_PER_PARTITION = 20_000
TASK_ROWS = 200_000  # collapsed rows of a training set that one task may hold


@dataclass
class Tree:
    """A regression tree in heap layout: node i has children 2i+1 and 2i+2."""

    # node -> (feature, threshold, gain); rows below the threshold go left
    splits: dict[int, tuple[int, float, float]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)  # node -> value

    def to_json(self) -> dict:
        return {"splits": {str(k): list(v) for k, v in self.splits.items()},
                "leaves": {str(k): v for k, v in self.leaves.items()}}

    @classmethod
    def from_json(cls, d: dict) -> "Tree":
        return cls({int(k): (int(v[0]), float(v[1]), float(v[2])) for k, v in d["splits"].items()},
                   {int(k): float(v) for k, v in d["leaves"].items()})


def _pack(trees: Sequence[Tree], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees as arrays of full depth: split features, thresholds, and leaf values.

    Below an early leaf every row goes left, so its value sits at the leftmost end.
    """
    inner = 2 ** depth - 1
    feature = np.zeros((len(trees), max(inner, 1)), dtype=np.int64)
    threshold = np.full((len(trees), max(inner, 1)), np.inf)
    value = np.zeros((len(trees), inner + 1))
    for i, tree in enumerate(trees):
        for node, (f, t, _) in tree.splits.items():
            if node < inner:
                feature[i, node], threshold[i, node] = f, t
        for node, v in tree.leaves.items():
            while node < inner:
                node = 2 * node + 1
            value[i, node - inner] = v
    return feature, threshold, value


def _ends(x: np.ndarray, packed) -> np.ndarray:
    """Which end (0-based, from the left) each row of ``x`` reaches in each packed tree."""
    feature, threshold, value = packed
    tree, row = np.arange(len(feature))[:, None], np.arange(len(x))
    node = np.zeros((len(feature), len(x)), dtype=np.int64)
    for _ in range(int(math.log2(value.shape[1]))):
        node = 2 * node + 1 + (x[row, feature[tree, node]] >= threshold[tree, node])
    return node - (value.shape[1] - 1)


def _outputs(x: np.ndarray, packed) -> np.ndarray:
    """Leaf value of each row in each packed tree."""
    return packed[2][np.arange(len(packed[2]))[:, None], _ends(x, packed)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Class probabilities; classes run along the first axis."""
    e = np.exp(scores - scores.max(axis=0))
    return e / e.sum(axis=0)


class BoostedTreesModel:
    """A fitted ensemble: initial log priors and K trees per stage."""

    def __init__(self, feature_cols, init, trees, learning_rate, num_classes, train_loss=None):
        self.feature_cols = list(feature_cols)
        self.init = list(init)
        self.trees = trees  # list (stages) of list (classes) of Tree
        self.learning_rate = learning_rate
        self.num_classes = num_classes
        self.train_loss = train_loss or []
        self._packed = None

    @property
    def feature_importances(self) -> np.ndarray:
        """Mean over trees of each tree's normalised split gain per feature."""
        total = np.zeros(len(self.feature_cols))
        n = 0
        for stage in self.trees:
            for tree in stage:
                imp = np.zeros(len(self.feature_cols))
                for f, _, gain in tree.splits.values():
                    imp[f] += gain
                if imp.sum() > 0:
                    total += imp / imp.sum()
                n += 1
        if n == 0 or total.sum() == 0:
            return total
        total /= n
        return total / total.sum()

    def raw_scores(self, x: np.ndarray, num_stages=None) -> np.ndarray:
        if self._packed is None:
            last = max([0] + [node for stage in self.trees for tree in stage for node in tree.leaves])
            self._packed = [_pack(stage, int(math.log2(last + 1))) for stage in self.trees]
        scores = np.tile(np.asarray(self.init, dtype=float)[:, None], (1, len(x)))
        for packed in self._packed[:num_stages]:
            scores += self.learning_rate * _outputs(x, packed)
        return scores.T

    def predict_proba(self, x: np.ndarray, num_stages=None) -> np.ndarray:
        return _softmax(self.raw_scores(x, num_stages).T).T

    def transform(self, df: DataFrame, out_col: str = "probs") -> DataFrame:
        """Add ``out_col``: class probabilities as array<double>, in class order.

        Scoring runs in Arrow batches inside the tasks; the trees travel with
        the task as small arrays.
        """
        model = self
        cols = self.feature_cols
        schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

        def score(batches):
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                p = model.predict_proba(x)
                pdf[out_col] = list(p)
                yield pdf

        return df.mapInPandas(score, schema)

    def save(self, path: str, spark) -> None:
        payload = {"feature_cols": self.feature_cols, "init": self.init,
                   "learning_rate": self.learning_rate, "num_classes": self.num_classes,
                   "train_loss": self.train_loss,
                   "trees": [[t.to_json() for t in stage] for stage in self.trees]}
        spark.createDataFrame([(json.dumps(payload),)], "model string").coalesce(1) \
            .write.mode("overwrite").text(path)

    @classmethod
    def load(cls, path: str, spark) -> "BoostedTreesModel":
        d = json.loads("".join(r[0] for r in spark.read.text(path).collect()))
        trees = [[Tree.from_json(t) for t in stage] for stage in d["trees"]]
        return cls(d["feature_cols"], d["init"], trees, d["learning_rate"], d["num_classes"], d["train_loss"])


@dataclass(frozen=True)
class MulticlassBoostedTrees:
    """Estimator for :class:`BoostedTreesModel`.

    Parameters follow the usual names: ``num_stages`` trees per class,
    ``max_depth``, ``learning_rate`` and ``min_leaf`` (minimum rows in a leaf).
    Features must be numbers without nulls; every distinct value is a possible split.
    ``features`` names those the trees may use, by default all.
    """

    num_stages: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf: int = 1
    checkpoint_interval: int = 10
    track_loss: bool = False
    features: tuple[str, ...] | None = None

    def fit(self, df: DataFrame, feature_cols: list[str], num_classes: int, label_col: str = "label") -> BoostedTreesModel:
        return fit_together([df], [self], feature_cols, num_classes, label_col)[0][0]


@dataclass
class _Fit:
    """One model being grown: its training set, settings, priors and trees."""

    data: int
    params: MulticlassBoostedTrees
    init: list[float]
    rows: float
    features: frozenset[int]  # positions that its trees may use
    stages: list[list[Tree]] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)


def fit_together(datasets: Sequence[DataFrame], candidates: Sequence[MulticlassBoostedTrees], feature_cols: list[str],
                 num_classes: int, label_col: str = "label") -> list[list[BoostedTreesModel]]:
    """Fit every candidate on every training set in shared passes; models by training set, then candidate.

    Candidates may differ in learning rate, leaf size and features only.  No training set may be empty.
    """
    shared = candidates[0]
    if any((c.num_stages, c.max_depth) != (shared.num_stages, shared.max_depth) for c in candidates):
        raise ValueError("candidates fitted together need the same number of stages and depth")
    ensure_checkpoint_dir(datasets[0].sparkSession)
    K, C = num_classes, len(candidates)
    rows = None
    for d, df in enumerate(datasets):
        part = df.select(F.lit(d).alias("data"), F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("x"),
                         F.col(label_col).alias("y"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.groupBy("data", "x").agg(F.expr(
        f"array({', '.join(f'CAST(count_if(y = {k}) AS DOUBLE)' for k in range(K))})").alias("w")).checkpoint()
    totals = {r["data"]: r for r in rows.groupBy("data").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("w", F.lit(k))).alias(f"w{k}") for k in range(K)]).collect()}
    fits = []
    for d in range(len(datasets)):
        counts = [totals[d][f"w{k}"] for k in range(K)]
        init = [math.log(max(c / sum(counts), EPS)) for c in counts]
        for c in candidates:
            if unknown := set(c.features or ()) - set(feature_cols):
                raise ValueError(f"no feature is called {sorted(unknown)}")
            used = frozenset(i for i, name in enumerate(feature_cols) if c.features is None or name in c.features)
            fits.append(_Fit(d, c, init, sum(counts), used))
    if max(t["n"] for t in totals.values()) <= TASK_ROWS:
        _grow_in_tasks(rows, fits, C, K)
    else:
        _grow_by_levels(rows, fits, C, K, sum(t["n"] for t in totals.values()))
    models = [BoostedTreesModel(feature_cols, f.init, f.stages, f.params.learning_rate, K, f.losses) for f in fits]
    return [models[d * C:(d + 1) * C] for d in range(len(datasets))]


def _grow_in_tasks(rows: DataFrame, fits: list[_Fit], C: int, K: int) -> None:
    """Grow every fit in a task of its own, with all rows of its training set at hand."""
    def grow(table: pa.Table) -> pa.Table:
        number = table["fit"][0].as_py()
        fit = fits[number]
        x, w = (np.stack(table[c].to_numpy()) for c in "xw")
        _grow_whole(x, w, fit, K)
        grown = {"trees": [[t.to_json() for t in stage] for stage in fit.stages], "losses": fit.losses}
        return pa.table({"fit": pa.array([number], pa.int32()), "grown": [json.dumps(grown)]})

    first = F.col("data") * C
    each = rows.withColumn("fit", F.explode(F.sequence(first, first + C - 1)))
    spread = each.repartition(4 * len(fits), "fit")  # a fixed number, so that small fits do not end up in one task
    for row in spread.groupBy("fit").applyInArrow(grow, "fit int, grown string").collect():
        grown, fit = json.loads(row["grown"]), fits[row["fit"]]
        fit.stages += [[Tree.from_json(t) for t in stage] for stage in grown["trees"]]
        fit.losses += grown["losses"]


def _grow_whole(x: np.ndarray, w: np.ndarray, fit: _Fit, K: int) -> None:
    """Grow all stages of a fit on rows ``x`` that stand for ``w`` rows of each class."""
    rows, depth = _SortedRows(x, w, fit.features), fit.params.max_depth
    scores = np.tile(np.asarray(fit.init)[:, None], (1, len(x)))

    def note_loss(p):
        if fit.params.track_loss:
            fit.losses.append(-(rows.w * np.log(np.clip(p, EPS, 1 - EPS))).sum() / fit.rows)

    for _ in range(fit.params.num_stages):
        p = _softmax(scores)
        note_loss(p)
        rows.set_probabilities(p)
        _grow_stage(lambda growing, level: rows.best_splits(growing[0], level, fit.params.min_leaf), [fit], K)
        scores += fit.params.learning_rate * _outputs(x, _pack(fit.stages[-1], depth))
    note_loss(_softmax(scores))


class _SortedRows:
    """The rows of a training set that fits one task, sorted once by each feature.

    Finds the splits that :func:`_sums` and :func:`_choose` find. A level costs one step for each row, class and
    feature, however many nodes it has: rows are counted by node and value. Where a feature has too many values for
    that, rows are dealt to their nodes in sorted order.
    """

    def __init__(self, x: np.ndarray, w: np.ndarray, features: frozenset[int]):
        self.x, self.w = x, np.ascontiguousarray(w.T)
        self.weight = self.w.sum(axis=0)
        self.sorted = {}
        for f in sorted(features):
            values, place = np.unique(x[:, f], return_inverse=True)
            order = np.argsort(place, kind="stable")
            self.sorted[f] = order, place, values

    def set_probabilities(self, p: np.ndarray) -> None:
        """Residuals and curvatures of each class under its probabilities."""
        self.residual, self.curvature = self.w - self.weight * p, self.weight * p * (1 - p)

    def best_splits(self, trees: list[Tree], level: int, min_leaf: int) -> dict:
        """Best split of every open node at ``level``, in the form of :func:`_read_splits`."""
        width = 2 ** level
        ends = _ends(self.x, _pack(trees, level))
        ends = np.where(np.take_along_axis(_open_nodes(trees, level), ends, axis=1), ends, width).astype(np.uint16)
        live = (ends < width).sum(axis=1)
        found = {}
        for f, (order, place, values) in self.sorted.items():
            seen = np.zeros((width, len(values)), bool)  # values in the nodes of any class
            best = {}
            for k in range(len(trees)):
                for end, split in self._best_of_class(k, ends[k], live[k], order, place, seen, max(min_leaf, 1)):
                    best[0, k, end] = split
            seen = [np.flatnonzero(line) for line in seen]
            for key, (gain, at, *sums) in best.items():
                if key in found and gain <= found[key][1][0]:
                    continue
                values_seen = seen[key[2]]
                threshold = 0.0
                if gain > -1.0:
                    threshold = (values[at] + values[values_seen[np.searchsorted(values_seen, at, side="right")]]) / 2
                found[key] = f, [float(v) for v in (gain, threshold, *sums)]
        return found

    def _counted_sums(self, k: int, ends: np.ndarray, live: int, order: np.ndarray, place: np.ndarray, width: int, V: int):
        """The cells (node * V + place of the value) that hold rows, with the rows, residuals and curvatures of a class."""
        cell = ends.astype(np.int64) * V + place
        sums = [np.bincount(cell, m, (width + 1) * V)[:width * V] for m in (self.weight, self.residual[k], self.curvature[k])]
        held = np.flatnonzero(sums[0])  # rows of closed nodes lie behind the last cell
        return held, *(m[held] for m in sums)

    def _sorted_sums(self, k: int, ends: np.ndarray, live: int, order: np.ndarray, place: np.ndarray, width: int, V: int):
        """The same, with as much memory as there are rows."""
        node = ends[order]
        row = order[np.argsort(node, kind="stable")[:live]]  # by node, then value; rows of closed nodes come last
        cell = ends[row].astype(np.int64) * V + place[row]
        w, r, h = self.weight[row], self.residual[k][row], self.curvature[k][row]
        new = np.diff(cell, prepend=-1) > 0
        if not new.all():
            group = np.cumsum(new) - 1
            w, r, h, cell = *(np.bincount(group, m) for m in (w, r, h)), cell[new]
        return cell, w, r, h

    def _best_of_class(self, k: int, ends: np.ndarray, live: int, order: np.ndarray, place: np.ndarray, seen: np.ndarray, least: int):
        """For each node of a class: gain, last value to the left, and the sums on the left and in all."""
        width, V = seen.shape
        sums = self._counted_sums if width * V <= len(order) else self._sorted_sums
        cell, w, r, h = sums(k, ends, live, order, place, width, V)
        seen.ravel()[cell] = True
        # Summed over all values, also those that a node lacks, as sums from several batches are.
        spread, totals = np.zeros(width * V), []
        for m in (r, h):
            spread[cell] = m
            totals.append(spread.reshape(width, V).sum(axis=1))
        bounds = np.searchsorted(cell, np.arange(width + 1) * V)
        for end, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            if lo == hi:
                continue
            left, tr, th = np.cumsum(w[lo:hi]), totals[0][end], totals[1][end]
            tw = left[-1]
            allowed = slice(np.searchsorted(left, least), np.searchsorted(left, tw - least, side="right"))
            lw, lr = left[allowed], np.cumsum(r[lo:hi])[allowed]
            if not len(lw):
                yield end, (-1.0, 0, 0.0, 0.0, 0.0, tw, tr, th)
                continue
            gain = lr * lr / lw + (tr - lr) ** 2 / (tw - lw) - tr * tr / tw
            i = int(gain.argmax())
            at = lo + allowed.start + i
            yield end, (gain[i], cell[at] - end * V, lw[i], lr[i], np.cumsum(h[lo:at + 1])[-1], tw, tr, th)


def _grow_by_levels(rows: DataFrame, fits: list[_Fit], C: int, K: int, count: int) -> None:
    """Grow all fits together, one aggregation over the rows of all tasks for each level."""
    shared = fits[0].params
    starts = F.array(*[F.array(*[F.lit(v) for v in fits[d].init * C]) for d in range(0, len(fits), C)])
    state = rows.withColumn("s", F.get(starts, F.col("data"))).repartition(-(-count // ROWS_PER_PARTITION)).persist()
    written = 0  # stages whose trees the stored scores include
    for stage in range(shared.num_stages):
        if stage - written >= shared.checkpoint_interval:
            newer = state.mapInArrow(_advance(fits, written, K), state.schema).checkpoint().persist()
            state.unpersist()
            state, written = newer, stage
        _grow_stage(lambda growing, level: _best_splits(state, fits, written, growing, level, K), fits, K)
    if shared.track_loss:
        _best_splits(state, fits, written, [[Tree() for _ in range(K)] for _ in fits], 0, K)
    state.unpersist()


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """An array column whose arrays are equally long, as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _recent_trees(fits: list[_Fit], written: int):
    """Per fit: training set, learning rate, and the packed trees that the stored scores lack."""
    return [(f.data, f.params.learning_rate, [_pack(trees, f.params.max_depth) for trees in f.stages[written:]])
            for f in fits]


def _current_scores(x, s, fit_of_data: int, recent, K: int) -> np.ndarray:
    """Scores (class, row) of one fit: the stored ones plus the recent trees."""
    _, rate, stages = recent
    scores = s[:, fit_of_data * K:(fit_of_data + 1) * K].T.copy()
    for packed in stages:
        scores += rate * _outputs(x, packed)
    return scores


def _advance(fits: list[_Fit], written: int, K: int):
    """Task function that brings the stored scores up to date."""
    recent = _recent_trees(fits, written)
    C = sum(1 for f in fits if f.data == 0)

    def run(batches):
        for batch in batches:
            data, x, s = batch.column("data").to_numpy(), _matrix(batch, "x"), _matrix(batch, "s").copy()
            for d in np.unique(data):
                at = np.flatnonzero(data == d)
                s[at] = np.vstack([_current_scores(x[at], s[at], c, recent[d * C + c], K) for c in range(C)]).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("data", "x", "w")), _lists(s)],
                                             names=["data", "x", "w", "s"])
    return run


def _open_nodes(trees: list[Tree], level: int) -> np.ndarray:
    """Whether each node (tree, place from the left) of a level is open: no leaf lies on the way to it."""
    width = 2 ** level
    is_open = np.ones((len(trees), width), dtype=bool)
    for k, tree in enumerate(trees):
        for end in range(width):
            node = end + width - 1
            while node and (node - 1) // 2 in tree.splits:
                node = (node - 1) // 2
            is_open[k, end] = node == 0
    return is_open


def _sums(fits: list[_Fit], written: int, growing: list[list[Tree]], level: int, K: int):
    """Task function: rows, residuals and curvatures of each class per fit, feature, node and feature value.

    Nodes are numbered from the left within the level.  Each batch's totals of a node come as value -inf, so
    they sort before the values.  The training loss comes as feature -1.
    """
    recent = _recent_trees(fits, written)
    partial = [_pack(trees, level) for trees in growing]
    width, C = 2 ** level, sum(1 for f in fits if f.data == 0)
    is_open = [_open_nodes(trees, level) for trees in growing]
    with_loss = level == 0 and fits[0].params.track_loss

    def rows_of(fit, f, node, v, sums):
        """``sums`` holds one row for each row of the result."""
        keys = [pa.array(np.full(len(v), key, dtype=np.int32)) for key in (fit, f)]
        return pa.RecordBatch.from_arrays(
            [*keys, pa.array(node.astype(np.int32)), pa.array(v.astype(float)), _lists(sums)],
            names=["fit", "f", "node", "v", "sums"])

    def run(batches):
        for batch in batches:
            data = batch.column("data").to_numpy()
            for d in np.unique(data):
                at = data == d
                x, w, s = (_matrix(batch, c)[at] for c in "xws")
                w = w.T
                weight = w.sum(axis=0)
                values = [np.unique(column, return_inverse=True) for column in x.T]
                for c in range(C):
                    fit = int(d) * C + c
                    p = _softmax(_current_scores(x, s, c, recent[fit], K))
                    if with_loss:
                        loss = -(w * np.log(np.clip(p, EPS, 1 - EPS))).sum()
                        yield rows_of(fit, -1, np.zeros(1), np.full(1, -np.inf), np.full((1, 3 * K), loss))
                    ends = _ends(x, partial[fit])
                    live = np.take_along_axis(is_open[fit], ends, axis=1)
                    measures = [live * weight, live * (w - weight * p), live * (weight * p * (1 - p))]
                    for f, (v, place) in enumerate(values):
                        if f not in fits[fit].features:
                            continue
                        cell = ((np.arange(K)[:, None] * width + ends) * len(v) + place).ravel()
                        sums = np.stack([np.bincount(cell, m.ravel(), K * width * len(v)) for m in measures])
                        sums = sums.reshape(3 * K, width, len(v))
                        node, value = np.nonzero(sums[:K].any(axis=0))
                        yield rows_of(fit, f, node, v[value], sums[:, node, value].T)
                        node = np.unique(node)
                        yield rows_of(fit, f, node, np.full(len(node), -np.inf), sums.sum(axis=2)[:, node].T)
    return run


def _choose(min_leaf: list[int], K: int):
    """Task function: best split of each class per fit, feature and node, from sums sorted by value.

    The gain of a split is the drop in squared error of the residuals:
    R_l^2 / W_l + R_r^2 / W_r - R^2 / W, with both sides holding at least
    ``min_leaf`` rows.  Ties go to the smaller value.
    """
    def result(key, best, total):
        row = np.vstack([best, total.reshape(3, K)])
        return pa.RecordBatch.from_arrays([pa.array([k], pa.int32()) for k in key] + [_lists(row.reshape(1, -1))],
                                          names=["fit", "f", "node", "best"])

    def run(batches):
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("fit", "f", "node")], axis=1)
            values, sums = batch.column("v").to_numpy(), _matrix(batch, "sums")
            starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for lo, hi in zip([0, *starts], [*starts, len(keys)]):
                if current != tuple(keys[lo]):
                    if current:
                        yield result(current, best, total)
                    current = tuple(keys[lo].tolist())
                    total, left, last = np.zeros(3 * K), np.zeros(3 * K), -np.inf
                    # gain, threshold, and rows, residuals, curvatures to the left
                    best = np.full((5, K), 0.0)
                    best[0] = -1.0
                first = lo + np.searchsorted(values[lo:hi], -np.inf, side="right")
                total += sums[lo:first].sum(axis=0)
                if first == hi:
                    continue
                v = values[first:hi]
                before = np.concatenate([[last], v[:-1]])
                reached = left + np.cumsum(sums[first:hi], axis=0)
                w, r, h = np.vstack([left, reached[:-1]]).reshape(-1, 3, K).transpose(1, 0, 2)
                left, last = reached[-1], v[-1]
                tw, tr, _ = total.reshape(3, K)
                least = max(min_leaf[current[0]], 1)
                allowed = (w >= least) & (tw - w >= least) & ((v > before) & (before > -np.inf))[:, None]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(allowed, r * r / w + (tr - r) ** 2 / (tw - w) - tr * tr / tw, -1.0)
                at, k = gain.argmax(axis=0), np.arange(K)
                found = np.stack([gain[at, k], (before[at] + v[at]) / 2, w[at, k], r[at, k], h[at, k]])
                best = np.where(found[0] > best[0], found, best)
        if current:
            yield result(current, best, total)
    return run


def _best_splits(state: DataFrame, fits: list[_Fit], written: int, growing: list[list[Tree]], level: int, K: int):
    """Best split of every open node at ``level`` by (fit, class, node): feature and what :func:`_choose` found.

    Ties go to the earlier feature.  The training loss, where it comes along, is added to the fits.
    """
    best = (state.mapInArrow(_sums(fits, written, growing, level, K),
                             "fit int, f int, node int, v double, sums array<double>")
            .repartition("fit", "f", "node").sortWithinPartitions("fit", "f", "node", "v")
            .mapInArrow(_choose([f.params.min_leaf for f in fits], K), "fit int, f int, node int, best array<double>"))
    return _read_splits(best.collect(), fits, K)


def _read_splits(best: Sequence, fits: list[_Fit], K: int) -> dict:
    found = {}
    for row in sorted(best, key=lambda r: r["f"]):
        details = np.asarray(row["best"]).reshape(8, K)
        if row["f"] < 0:
            fits[row["fit"]].losses.append(details[5, 0] / fits[row["fit"]].rows)
            continue
        for k in range(K):
            key = (row["fit"], k, row["node"])
            if details[5, k] > 0 and (key not in found or details[0, k] > found[key][1][0]):
                found[key] = (row["f"], details[:, k].tolist())
    return found


def _grow_stage(best_splits: Callable, fits: list[_Fit], K: int) -> None:
    """Grow and append the next tree of every fit and class; best_splits takes the growing trees and the level."""
    depth = fits[0].params.max_depth
    growing = [[Tree() for _ in range(K)] for _ in fits]

    def leaf(r, h):
        return (K - 1) / K * r / h if abs(h) > 1e-150 else 0.0

    for level in range(depth):
        found = best_splits(growing, level)
        for (i, k, end), (f, (gain, threshold, _, lr, lh, tw, tr, th)) in found.items():
            tree, node = growing[i][k], end + 2 ** level - 1
            if gain <= 1e-12 * max(1.0, tr * tr / tw):
                tree.leaves[node] = leaf(tr, th)
                continue
            tree.splits[node] = (f, threshold, gain)
            if level == depth - 1:
                tree.leaves[2 * node + 1] = leaf(lr, lh)
                tree.leaves[2 * node + 2] = leaf(tr - lr, th - lh)
        if not any(tree.splits.keys() & set(range(2 ** level - 1, 2 ** (level + 1) - 1))
                   for trees in growing for tree in trees):
            break
    for fit, trees in zip(fits, growing):
        fit.stages.append(trees)
