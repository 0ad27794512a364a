"""Submission jobs: class probabilities for every template device, written as CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from devicelens.plans import brand_jobs
from devicelens.session import scratch_path
from devicelens.sources.sinks import write_predictions
from devicelens.sources.tables import Tables


def _write(spark: SparkSession, root: str, scores: DataFrame, out_dir: str | None, **kw) -> DataFrame:
    template = Tables(spark, root).submission_template(ordered=True)
    out_dir = out_dir or scratch_path(spark, "submissions", uuid.uuid4().hex)
    write_predictions(scores, template, out_dir, order_col="_ord", **kw)
    return scores


def prior_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every template device scored with the train class shares; written as headed CSV."""
    return _write(spark, root, brand_jobs.prior_scores(spark, root), out_dir)


def brand_frequency_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add-one smoothed class frequencies of each device's brand; written as headed CSV."""
    return _write(spark, root, brand_jobs.brand_frequency_scores(spark, root), out_dir)
