"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from devicelens.session import build_session

    scratch = tempfile.mkdtemp(prefix="devicelens-test-")
    spark = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                            "spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="devicelens-out-")
