"""Model jobs: classifiers, out-of-fold scores, searches and submissions.

Training rows are train devices with the brand and model of their first
brand row (and their event count where a job uses it), two unshuffled
stratified folds and an integer class code.  Vocabularies and all other
learnt state are fitted on the rows a model trains on, never on the rows it
scores.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.functions.text import class_column_name
from devicelens.ml.boosting import BoostedTreesModel, MulticlassBoostedTrees, fit_together
from devicelens.ml.encoding import BrandModelEncoder, OneHotBrandModel
from devicelens.ml.folds import class_labels, stratified_folds, with_class_code
from devicelens.ml.forest import RandomForest
from devicelens.ml.linear import OneVsRestLinearSVM, OneVsRestLogistic
from devicelens.ml.metrics import argmax_column, log_loss
from devicelens.ml.pca import CenteredPCA
from devicelens.ml.selection import anova_f_long, keep_important, top_k
from devicelens.ml.tuning import grid_search, out_of_fold, parallel_map
from devicelens.ml.union import Branch, FeatureUnion
from devicelens.operators import usage as U
from devicelens.operators.devices import first_brand_rows, listed_devices
from devicelens.operators.joins import append_feature_block
from devicelens.session import ensure_checkpoint_dir, scratch_path
from devicelens.sources.sinks import write_predictions
from devicelens.sources.tables import Tables

BRAND_FEATURES = ["brand_code", "model_code"]
# Candidate grid of the brand and model boosting search: learning rate x leaf size.
BRAND_GRID = [{"learning_rate": lr, "min_leaf": leaf} for lr in (0.0001, 0.001) for leaf in (64, 96, 128)]


def training_frame(t: Tables, with_events: bool = False) -> tuple[DataFrame, list[str]]:
    """Train devices with first brand row, folds, class code (and event count)."""
    ensure_checkpoint_dir(t.spark)
    train = t.train_devices(ordered=True)
    classes = class_labels(train)
    df = train.join(first_brand_rows(t.phone_brands(ordered=True)), "device_id", "left")
    if with_events:
        events = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
        df = append_feature_block(df, events, "device_id", fill={"event_count": 0})
    df = with_class_code(stratified_folds(df), classes)
    cols = ["device_id", "grp", "fold", "label", "phone_brand", "device_model"] + (["event_count"] if with_events else [])
    return df.select(*cols).checkpoint(), classes


def probs_to_columns(df: DataFrame, classes: list[str], probs_col: str = "probs", keep=("device_id",)) -> DataFrame:
    return df.select(*keep, *[F.get(F.col(probs_col), i).alias(class_column_name(c)) for i, c in enumerate(classes)])


# ---------------------------------------------------------------- brand boosting

class BrandBoosting:
    """Brand and model vocabularies with the boosted trees fitted on their codes."""

    def __init__(self, encoder: BrandModelEncoder, model: BoostedTreesModel):
        self.encoder, self.model = encoder, model

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.transform(df))

    def save(self, path: str) -> None:
        self.encoder.save(f"{path}/vocabularies")
        self.model.save(f"{path}/trees", self.encoder.brands.table.sparkSession)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BrandBoosting":
        return cls(BrandModelEncoder.load(spark, f"{path}/vocabularies"),
                   BoostedTreesModel.load(f"{path}/trees", spark))


def fit_brand_models(trainings: list[DataFrame], candidates: list[MulticlassBoostedTrees], num_classes: int,
                     extra_features=()) -> list[list[BrandBoosting]]:
    """Every candidate fitted on every training set, each set with its own vocabularies."""
    encoders = [BrandModelEncoder().fit(train) for train in trainings]
    coded = [enc.transform(train) for enc, train in zip(encoders, trainings)]
    models = fit_together(coded, candidates, BRAND_FEATURES + list(extra_features), num_classes)
    return [[BrandBoosting(enc, model) for model in row] for enc, row in zip(encoders, models)]


def fold_trainings(data: DataFrame) -> list[DataFrame]:
    """For each fold, the rows of the other one."""
    return [data.where(F.col("fold") != fold) for fold in (0, 1)]


def boosted_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold class probabilities of boosted trees on brand, model and event count."""
    data, classes = training_frame(Tables(spark, root), with_events=True)
    models = fit_brand_models(fold_trainings(data), [MulticlassBoostedTrees()], len(classes), ["event_count"])
    parts = [model.transform(data.where(F.col("fold") == fold)) for fold, (model,) in enumerate(models)]
    scored = parts[0].unionByName(parts[1])
    return probs_to_columns(scored, classes, keep=("device_id", "fold", "grp"))


def random_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold class probabilities of a 10-tree random forest on brand, model and event count."""
    data, classes = training_frame(Tables(spark, root), with_events=True)

    def fit_predict(train, test):
        enc = BrandModelEncoder().fit(train)
        feats = BRAND_FEATURES + ["event_count"]
        model = RandomForest(num_trees=10).fit(enc.transform(train), feats)
        return model.transform(enc.transform(test), num_classes=len(classes))

    return probs_to_columns(out_of_fold(data, fit_predict), classes, keep=("device_id", "fold", "grp"))


def linear_svm_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predicted class of one-vs-rest linear SVMs on one-hot brand and model."""
    data, classes = training_frame(Tables(spark, root))

    def fit_predict(train, test):
        enc = OneHotBrandModel().fit(train)
        model = OneVsRestLinearSVM(C=1.0).fit(enc.transform(train), "features", len(classes))
        return model.transform(enc.transform(test), "margins")

    scored = out_of_fold(data, fit_predict)
    names = F.array(*[F.lit(c) for c in classes])
    return scored.select("device_id", "fold", "grp",
                         F.get(names, argmax_column("margins")).alias("predicted"))


def logistic_regression_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold normalised one-vs-rest logistic probabilities on one-hot brand and model."""
    data, classes = training_frame(Tables(spark, root))

    def fit_predict(train, test):
        enc = OneHotBrandModel().fit(train)
        model = OneVsRestLogistic(C=1.0).fit(enc.transform(train), "features", len(classes))
        return model.transform(enc.transform(test))

    return probs_to_columns(out_of_fold(data, fit_predict), classes, keep=("device_id", "fold", "grp"))


def logistic_regression_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Every coefficient of one-vs-rest L2 logistic regressions of class on brand indicators."""
    t = Tables(spark, root)
    data, classes = training_frame(t)
    enc = OneHotBrandModel(model_col=None).fit(data)
    feats = enc.transform(data)
    model = OneVsRestLogistic(C=1.0).fit(feats, "features", len(classes))
    brands = [r["value"] for r in enc.brands.table.orderBy("code").collect()]
    coef, icpt = model.coefficients, model.intercepts
    rows = []
    for k, c in enumerate(classes):
        rows.append((c, "intercept", float(icpt[k])))
        rows.extend((c, f"phone_brand={b}", float(coef[k, j])) for j, b in enumerate(brands))
    return spark.createDataFrame(rows, "grp string, feature string, coefficient double")


def boosting_training_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean training log loss after every boosting stage (stage 0 = class priors)."""
    data, classes = training_frame(Tables(spark, root))
    [[fitted]] = fit_brand_models([data], [MulticlassBoostedTrees(track_loss=True)], len(classes))
    rows = [(i, float(v)) for i, v in enumerate(fitted.model.train_loss)]
    return spark.createDataFrame(rows, "stage int, train_log_loss double")


def _brand_search(spark: SparkSession, root: str):
    data, classes = training_frame(Tables(spark, root))
    # the candidates fitted on all rows grow in the same passes as those of the folds, so the refit is one of them
    *by_fold, refits = fit_brand_models([*fold_trainings(data), data], [MulticlassBoostedTrees(**c) for c in BRAND_GRID],
                                        len(classes))

    def score(cand, fold):
        return log_loss(by_fold[fold][BRAND_GRID.index(cand)].transform(data.where(F.col("fold") == fold)))

    results = grid_search(BRAND_GRID, score)
    best = next(r for r in results if r["best"])
    refit = refits[results.index(best)]
    return results, best, refit, classes


def brand_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Fold losses of every learning rate x leaf size candidate; the best is refitted."""
    results, best, _, _ = _brand_search(spark, root)
    print(f"best candidate: learning_rate={best['learning_rate']} min_leaf={best['min_leaf']} "
          f"cv log loss={best['mean']:.6f}")
    rows = [(float(r["learning_rate"]), int(r["min_leaf"]), float(r["fold_scores"][0]),
             float(r["fold_scores"][1]), float(r["mean"]), bool(r["best"])) for r in results]
    return spark.createDataFrame(rows, "learning_rate double, min_leaf int, fold0_log_loss double, "
                                       "fold1_log_loss double, mean_log_loss double, is_best boolean")


def write_submission(spark, root, scores: DataFrame, classes, out_dir=None, compression=None, now=None) -> DataFrame:
    t = Tables(spark, root)
    template = t.submission_template(ordered=True)
    cols = [c for c in template.columns if c not in ("device_id", "_ord")]
    missing = [class_column_name(c) for c in classes if class_column_name(c) not in cols]
    if missing:
        raise ValueError(f"classes {missing} have no column in the template")
    scores = scores.select("device_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in scores.columns
                                          else F.lit(0.0).alias(c) for c in cols])
    write_predictions(scores, template, out_dir or scratch_path(spark, "submissions", uuid.uuid4().hex),
                      now=now, compression=compression, order_col="_ord")
    return scores


def template_devices(t: Tables) -> DataFrame:
    return t.submission_template().select("device_id").join(first_brand_rows(t.phone_brands(ordered=True)),
                                                            "device_id", "left")


def brand_boosting_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: tune brand / model boosting by 2-fold log loss, refit, score the template."""
    t = Tables(spark, root)
    results, best, model, classes = _brand_search(spark, root)
    print(f"best candidate: learning_rate={best['learning_rate']} min_leaf={best['min_leaf']} "
          f"cv log loss={best['mean']:.6f}")
    scores = probs_to_columns(model.transform(template_devices(t)), classes)
    return write_submission(spark, root, scores, classes, out_dir)


def model_save_and_score(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit brand / model boosting once, save it, load it in a new session and score test devices."""
    t = Tables(spark, root)
    data, classes = training_frame(t)
    [[model]] = fit_brand_models([data], [MulticlassBoostedTrees(min_leaf=64)], len(classes))
    path = out_dir or scratch_path(spark, "models", uuid.uuid4().hex)
    model.save(path)
    fresh = spark.newSession()
    loaded = BrandBoosting.load(fresh, path)
    test = Tables(fresh, root).test_devices().join(first_brand_rows(Tables(fresh, root).phone_brands(ordered=True)),
                                                  "device_id", "left")
    return probs_to_columns(loaded.transform(test), classes)


def save_device_model(spark: SparkSession, root: str, path: str) -> list[str]:
    """Fit boosting on brand, model and event count of all train devices and save it; returns the classes."""
    data, classes = training_frame(Tables(spark, root), with_events=True)
    [[model]] = fit_brand_models([data], [MulticlassBoostedTrees()], len(classes), ["event_count"])
    model.save(path)
    return classes


# ---------------------------------------------------------------- families and stacking

FAMILIES = ["brand", "events"]


class _EventForest:
    def __init__(self, train: DataFrame, num_classes: int):
        self.num_classes = num_classes
        self.model = RandomForest(num_trees=10).fit(train, ["event_count"])

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df, num_classes=self.num_classes)


def _fit_families(trainings: list[DataFrame], num_classes: int) -> list[dict]:
    """Per training set, one fitted model for each feature family."""
    brands = fit_brand_models(trainings, [MulticlassBoostedTrees()], num_classes)
    forests = parallel_map(lambda train: _EventForest(train, num_classes), trainings, parallelism=3)
    return [{"brand": brand, "events": forest} for (brand,), forest in zip(brands, forests)]


def _family_probs(models: dict, df: DataFrame, *keep: str) -> DataFrame:
    """Class probabilities of each family's model, one row per device and family."""
    parts = [models[f].transform(df).select("device_id", F.lit(f).alias("family"), *keep, "probs") for f in FAMILIES]
    return parts[0].unionByName(parts[1])


def _out_of_fold_probs(by_fold: list[dict], data: DataFrame) -> DataFrame:
    parts = [_family_probs(models, data.where(F.col("fold") == fold), "fold") for fold, models in enumerate(by_fold)]
    return parts[0].unionByName(parts[1])


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold class probabilities of each feature family for every train device."""
    data, classes = training_frame(Tables(spark, root), with_events=True)
    return _out_of_fold_probs(_fit_families(fold_trainings(data), len(classes)), data)


def _stack_features(probs_by_family: DataFrame) -> DataFrame:
    wide = probs_by_family.groupBy("device_id").pivot("family", FAMILIES).agg(F.first("probs"))
    return wide.select("device_id", F.concat(*FAMILIES).alias("_stack"))


def stacked_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-family classifiers, out-of-fold probabilities, and a multinomial combiner on them."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    t = Tables(spark, root)
    data, classes = training_frame(t, with_events=True)
    *by_fold, refits = _fit_families([*fold_trainings(data), data], len(classes))
    train = _stack_features(_out_of_fold_probs(by_fold, data)).join(data.select("device_id", "label"), "device_id") \
        .select("device_id", F.col("label").cast("double").alias("label"), array_to_vector("_stack").alias("x")) \
        .checkpoint()
    n = train.count()
    combiner = LogisticRegression(featuresCol="x", labelCol="label", family="multinomial", regParam=1.0 / n,
                                  elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-9).fit(train)

    devices = template_devices(t)
    events = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
    devices = append_feature_block(devices, events, "device_id", fill={"event_count": 0})
    test = _stack_features(_family_probs(refits, devices)).select("device_id", array_to_vector("_stack").alias("x"))
    scored = combiner.setProbabilityCol("_p").transform(test).select("device_id", vector_to_array("_p").alias("probs"))
    return write_submission(spark, root, probs_to_columns(scored, classes), classes, out_dir)


def feature_branch_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Brand branch (boosting selects codes) and event branch (forest selects event count) feed a logistic combiner."""
    from pyspark.ml.feature import VectorAssembler

    t = Tables(spark, root)
    data, classes = training_frame(t, with_events=True)
    K = len(classes)
    trainings = [*fold_trainings(data), data]
    booster = MulticlassBoostedTrees(learning_rate=0.01, min_leaf=64)

    def combine(train, brand):
        coded = brand.encoder.transform(train)
        event_imp = RandomForest(num_trees=10).fit(coded, ["event_count"]).feature_importances
        keep = [BRAND_FEATURES[i] for i in keep_important(brand.model.feature_importances)] + \
               [["event_count"][i] for i in keep_important(event_imp)]
        va = VectorAssembler(inputCols=keep, outputCol="x")
        lr = OneVsRestLogistic(C=1.0).fit(va.transform(coded), "x", K)
        return lambda df: lr.transform(va.transform(brand.encoder.transform(df)))

    *by_fold, predict = [combine(train, brand) for train, (brand,) in
                         zip(trainings, fit_brand_models(trainings, [booster], K))]
    result = grid_search([{}], lambda _, fold: log_loss(by_fold[fold](data.where(F.col("fold") == fold))))[0]
    print(f"feature branches: cv log loss={result['mean']:.6f}")
    devices = template_devices(t)
    events = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
    devices = append_feature_block(devices, events, "device_id", fill={"event_count": 0})
    return write_submission(spark, root, probs_to_columns(predict(devices), classes), classes, out_dir)


def model_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each device feature under boosting and a forest; kept when at least the mean."""
    data, classes = training_frame(Tables(spark, root), with_events=True)
    feats = BRAND_FEATURES + ["event_count"]
    enc = BrandModelEncoder().fit(data)
    coded = enc.transform(data)
    gbt = MulticlassBoostedTrees(num_stages=100, max_depth=3, learning_rate=0.1).fit(coded, feats, len(classes))
    rf = RandomForest(num_trees=10).fit(coded, feats)
    rows = []
    for name, imp in (("boosted_trees", gbt.feature_importances), ("random_forest", rf.feature_importances)):
        kept = set(keep_important(imp))
        rows.extend((name, f, float(imp[i]), float(np.mean(imp)), i in kept) for i, f in enumerate(feats))
    return spark.createDataFrame(rows, "model string, feature string, importance double, "
                                       "mean_importance double, kept boolean")


# ---------------------------------------------------------------- usage features

def anova_top_features(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k label-count features of train devices with the largest ANOVA F against the class."""
    t = Tables(spark, root)
    train = t.train_devices().select("device_id", "grp")
    events = U.event_devices(t.device_events()).join(train.select("device_id"), "device_id", "left_semi")
    values = U.with_labels(U.device_apps(t.app_events(), events), t.app_labels()).groupBy("device_id", "label_id") \
        .agg(F.sum("n").alias("x"))
    scored = anova_f_long(values, train, "label_id", "x")
    return top_k(scored, "f_score", "label_id", k).select("rank", "label_id", "f_score")


USAGE_COLS = ["events", "app_rows", "installed_rows", "active_rows", "game_rows"]


def usage_pca(spark: SparkSession, root: str) -> DataFrame:
    """Centred principal components of five usage counts, fitted on train devices."""
    from devicelens.plans.usage_jobs import app_usage_rollup

    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    usage = app_usage_rollup(spark, root).checkpoint()  # read by the fit and by the projection
    train_ids = t.train_devices().select("device_id")
    pca = CenteredPCA().fit(usage.join(train_ids, "device_id", "left_semi"), USAGE_COLS)
    return pca.transform(usage).select("device_id", *pca.output_cols())


def svm_forest_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill gaps with -1, join column branches, keep features an SVM or a forest rates, combine by logistic regression.

    Features per listed device: brand code and model code (device_model
    alone, vocabularies over all first brand rows) and event count.  The
    branches (brand, model) and (brand) are concatenated with weight 1; a
    one-vs-rest linear SVM and a 10-tree forest each keep the features whose
    importance is at least their mean, and what either keeps feeds a
    normalised one-vs-rest logistic regression fitted once on all train devices.
    The submission is written as gzip-compressed CSV.
    """
    from pyspark.ml.feature import VectorSlicer
    from pyspark.ml.functions import array_to_vector, vector_to_array

    t = Tables(spark, root)
    events = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
    data, classes = training_frame(t)
    data = append_feature_block(data, events, "device_id")
    K = len(classes)
    first = first_brand_rows(t.phone_brands(ordered=True))
    enc = BrandModelEncoder(combine=False).fit(first)

    def features(df):
        return enc.transform(df).fillna(-1, subset=["brand_code", "model_code", "event_count"])

    columns = [*BRAND_FEATURES, "event_count"]
    branches = FeatureUnion([Branch("phone", tuple(BRAND_FEATURES)), Branch("brand", ("brand_code",))])
    joined = lambda df: branches.transform(features(df), columns, "x_all").withColumn("x_all", array_to_vector("x_all"))
    names = [f"x{i}" for i in range(len(branches.columns(columns)))]
    train = joined(data).checkpoint()
    svm = OneVsRestLinearSVM(C=1.0).fit(train, "x_all", K)
    forest = RandomForest(num_trees=10).fit(
        train.select("label", *[F.get(vector_to_array("x_all"), i).alias(n) for i, n in enumerate(names)]), names)
    keep = sorted({*keep_important(svm.feature_importances), *keep_important(forest.feature_importances)})
    chosen = VectorSlicer(inputCol="x_all", outputCol="x", indices=keep)
    lr = OneVsRestLogistic(C=1.0).fit(chosen.transform(train), "x", K)
    devices = append_feature_block(template_devices(t), events, "device_id")
    scored = lr.transform(chosen.transform(joined(devices)))
    return write_submission(spark, root, probs_to_columns(scored, classes), classes, out_dir, compression="gzip")
