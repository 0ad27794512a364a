"""The richest model: usage components, chosen by two tree ensembles and combined by logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.ml.boosting import BoostedTreesModel, MulticlassBoostedTrees
from devicelens.ml.forest import RandomForest
from devicelens.ml.linear import OneVsRestLogistic
from devicelens.ml.metrics import log_loss
from devicelens.ml.pca import CenteredPCA
from devicelens.ml.selection import anova_f_columns, keep_important
from devicelens.ml.tuning import grid_search, parallel_map
from devicelens.plans.brand_jobs import device_feature_table
from devicelens.plans.model_jobs import fold_trainings, probs_to_columns, training_frame, write_submission
from devicelens.sources.tables import Tables

FEATURES = ["brand_code", "model_code", "event_count", "app_rows"]


class SelectedComponents:
    """Principal components of a training set, and for each size of the two ensembles those that either of them rates.

    Boosting and forest are fitted once, at their largest size: the first stages and trees of a large ensemble are
    those of a small one. They only rate components, and see at most ``most_rows`` devices of the training set,
    chosen by a checksum of their id.
    """

    def __init__(self, train: DataFrame, num_classes: int, stages: Sequence[int], trees: Sequence[int], best: int, most_rows: int):
        self.pca = CenteredPCA().fit(train, FEATURES)
        rows = self.pca.transform(train)
        scores = anova_f_columns(rows, self.pca.output_cols(), "label")
        self.names = sorted(scores, key=scores.get, reverse=True)[:best]
        rated = rows.orderBy(F.xxhash64("device_id")).limit(most_rows).select("label", *self.names).checkpoint()
        boosted, forest = parallel_map(lambda fit: fit(), [
            lambda: MulticlassBoostedTrees(num_stages=max(stages)).fit(rated, self.names, num_classes),
            lambda: RandomForest(max(trees), keep_trees=False).fit(rated, self.names)])
        self.kept = {}
        for s, t in product(stages, trees):
            part = BoostedTreesModel(self.names, boosted.init, boosted.trees[:s], boosted.learning_rate, num_classes)
            self.kept[s, t] = tuple(sorted({*keep_important(part.feature_importances), *keep_important(forest.importances(t))}))

    def transform(self, df: DataFrame, kept: tuple[int, ...]) -> DataFrame:
        """Add the kept components as the vector ``x``."""
        values = F.array(*[F.col(self.names[i]) for i in kept])
        return self.pca.transform(df).withColumn("x", array_to_vector(values))


def pca_ensemble_submission(spark: SparkSession, root: str, out_dir: str | None = None, stages=(100, 500, 1500),
                            trees=(100, 500, 1500), penalties=(10.0, 1.0, 0.1), most_rows: int = 50_000) -> DataFrame:
    """Tune boosting stages, forest trees and C by 2-fold log loss, refit on all train devices and score the template."""
    data, classes = training_frame(Tables(spark, root))
    features = device_feature_table(spark, root).fillna(-1, FEATURES).select("device_id", *FEATURES).checkpoint()
    data = data.select("device_id", "fold", "label").join(features, "device_id").checkpoint()
    trainings = [*fold_trainings(data), data]
    selected = parallel_map(lambda train: SelectedComponents(train, len(classes), stages, trees, 10, most_rows), trainings)

    def fit(choice):
        number, kept = choice
        rows = selected[number].transform(trainings[number], kept)
        [models] = OneVsRestLogistic.fit_folds(rows, "x", len(classes), penalties, fold_col=None, folds=1)
        return dict(zip(penalties, models))
    # Sizes that keep the same components share their models.
    choices = sorted({(number, kept) for number, s in enumerate(selected) for kept in s.kept.values()})
    models = dict(zip(choices, parallel_map(fit, choices)))

    def scored(number, kept, C, df):
        return models[number, kept][C].transform(selected[number].transform(df, kept))
    tests = [(fold, kept, C) for fold, kept in choices if fold < 2 for C in penalties]
    losses = dict(zip(tests, parallel_map(lambda t: log_loss(scored(*t, data.where(F.col("fold") == t[0]))), tests)))
    grid = [{"stages": s, "trees": t, "C": C} for s, t, C in product(stages, trees, penalties)]
    results = grid_search(grid, lambda c, fold: losses[fold, selected[fold].kept[c["stages"], c["trees"]], c["C"]])
    best = next(r for r in results if r["best"])
    print(f"best of {len(grid)} candidates: stages={best['stages']} trees={best['trees']} C={best['C']} cv log loss={best['mean']:.6f}")
    devices = Tables(spark, root).submission_template().select("device_id").join(features, "device_id", "left").fillna(-1, FEATURES)
    final = scored(2, selected[2].kept[best["stages"], best["trees"]], best["C"], devices)
    return write_submission(spark, root, probs_to_columns(final, classes), classes, out_dir)
