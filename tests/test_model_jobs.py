"""Laws of the model jobs on the smallest tables: rows, folds, probabilities, equal devices, written files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from devicelens.plans import ensemble_jobs, model_jobs
from devicelens.sources.tables import Tables

from conftest import data_root

CLASSES = ["f_24", "f25_29", "f30_35", "f36_44", "f45_up", "m_24", "m25_29", "m30_35", "m36_44", "m45_up"]


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def probabilities(rows):
    p = np.array([[r[c] for c in CLASSES] for r in rows])
    assert (p >= 0).all() and (p <= 1).all() and np.allclose(p.sum(axis=1), 1, atol=1e-9)
    return p


@pytest.mark.parametrize("job", [model_jobs.boosted_tree_classifier, model_jobs.random_forest_classifier,
                                 model_jobs.logistic_regression_classifier])
def test_out_of_fold_probabilities(spark, root, job):
    rows = job(spark, root).collect()
    train = {r["device_id"]: r["grp"] for r in Tables(spark, root).train_devices().collect()}
    assert {r["device_id"]: r["grp"] for r in rows} == train and len(rows) == len(train)
    assert {r["fold"] for r in rows} == {0, 1}
    probabilities(rows)


def test_svm_predicts_known_classes(spark, root):
    rows = model_jobs.linear_svm_classifier(spark, root).collect()
    classes = {r["grp"] for r in rows}
    assert {r["predicted"] for r in rows} <= classes and len(rows) == Tables(spark, root).train_devices().count()


@pytest.mark.parametrize("job, options, suffix", [
    (model_jobs.brand_boosting_submission, {}, ".csv"), (model_jobs.feature_branch_submission, {}, ".csv"),
    (model_jobs.stacked_submission, {}, ".csv"), (model_jobs.svm_forest_submission, {}, ".csv.gz"),
    (ensemble_jobs.pca_ensemble_submission, {"stages": (2, 5), "trees": (3, 6)}, ".csv")])
def test_submissions(spark, root, scratch_dir, job, options, suffix):
    folder = os.path.join(scratch_dir, job.__name__)
    rows = job(spark, root, out_dir=folder, **options).collect()
    template = Tables(spark, root).submission_template()
    assert sorted(r["device_id"] for r in rows) == sorted(r[0] for r in template.select("device_id").collect())
    probabilities(rows)
    [written] = os.listdir(folder)
    assert written.startswith("submission_")
    assert all(name.endswith(suffix) for name in os.listdir(f"{folder}/{written}") if name.startswith("part-"))
    again = spark.read.option("header", True).csv(f"{folder}/{written}")
    assert again.columns == template.columns and again.count() == len(rows)


def test_coefficients_reach_the_optimum(spark):
    """Against dense Newton steps over the brand indicators of all train devices."""
    root = data_root("sf0.1")
    got = {(r["grp"], r["feature"]): r["coefficient"] for r in model_jobs.logistic_regression_coefficients(spark, root).collect()}
    data, classes = model_jobs.training_frame(Tables(spark, root))
    cells = data.groupBy("phone_brand", "label").count().collect()
    brands = sorted({r["phone_brand"] for r in cells} - {None})
    x = np.array([[r["phone_brand"] == b for b in brands] + [True] for r in cells], float)
    n, label = np.array([r["count"] for r in cells], float), np.array([r["label"] for r in cells])
    penalty = np.diag([1.0] * len(brands) + [0.0])
    for k, grp in enumerate(classes):
        w = np.zeros(len(brands) + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve(penalty + (x.T * (n * p * (1 - p))) @ x, penalty @ w + x.T @ (n * (p - (label == k))))
        found = [got[grp, f"phone_brand={b}"] for b in brands] + [got[grp, "intercept"]]
        assert np.allclose(found, w, rtol=1e-4, atol=1e-6)


def test_boosting_curve_starts_at_the_prior(spark, root):
    rows = model_jobs.boosting_training_curve(spark, root).orderBy("stage").collect()
    losses = [r["train_log_loss"] for r in rows]
    shares = np.array([r["count"] for r in Tables(spark, root).train_devices().groupBy("grp").count().collect()], float)
    shares /= shares.sum()
    assert len(rows) == 101 and np.isclose(losses[0], -(shares * np.log(shares)).sum()) and losses[-1] < losses[0]


def test_search_marks_the_lowest_mean(spark, root):
    rows = model_jobs.brand_grid_search(spark, root).collect()
    assert len(rows) == 6 and sum(r["is_best"] for r in rows) == 1
    assert min(rows, key=lambda r: r["mean_log_loss"])["mean_log_loss"] == next(r["mean_log_loss"] for r in rows if r["is_best"])
    assert all(np.isclose(r["mean_log_loss"], (r["fold0_log_loss"] + r["fold1_log_loss"]) / 2) for r in rows)


def test_out_of_fold_families_and_feature_selection(spark, root):
    rows = model_jobs.out_of_fold_predictions(spark, root).collect()
    assert len(rows) == 2 * Tables(spark, root).train_devices().count()
    assert np.allclose([sum(r["probs"]) for r in rows], 1)
    for r in model_jobs.model_feature_selection(spark, root).collect():
        assert r["kept"] == (r["importance"] >= r["mean_importance"] - 1e-12)


def test_a_saved_model_scores_all_test_devices(spark, root, scratch_dir):
    rows = model_jobs.model_save_and_score(spark, root, out_dir=f"{scratch_dir}/saved-model").collect()
    assert len(rows) == Tables(spark, root).test_devices().count()
    probabilities(rows)


def test_usage_components_are_centred_on_train_devices(spark, root):
    parts = model_jobs.usage_pca(spark, root)
    train = parts.join(Tables(spark, root).train_devices().select("device_id"), "device_id", "left_semi")
    names = [c for c in parts.columns if c != "device_id"]
    row = train.agg(*[F.avg(c).alias(c) for c in names], F.corr(names[0], names[1]).alias("r")).first()
    assert np.allclose([row[c] for c in names], 0, atol=1e-6) and abs(row["r"]) < 1e-6
