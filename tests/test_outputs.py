"""Written tables survive further runs."""

from __future__ import annotations

import os

from devicelens.plans import load_jobs, submission_jobs
from tests.conftest import data_root


def test_each_submission_keeps_its_file(spark):
    from devicelens.session import scratch_path
    root = data_root("sf0.001")
    folder = scratch_path(spark, "submissions")
    count = lambda: sum(any(f.endswith(".csv") for f in files) for _, _, files in os.walk(folder))
    before = count()
    submission_jobs.prior_submission(spark, root)
    submission_jobs.brand_frequency_submission(spark, root)
    assert count() == before + 2


def test_loading_twice_reports_the_same(spark, tmp_path):
    root = data_root("sf0.001")
    first = sorted(map(tuple, load_jobs.load_typed_tables(spark, root, str(tmp_path / "typed")).collect()))
    again = sorted(map(tuple, load_jobs.load_typed_tables(spark, root, str(tmp_path / "typed")).collect()))
    assert first == again and all(read == bad + good for _, read, bad, good in first)
