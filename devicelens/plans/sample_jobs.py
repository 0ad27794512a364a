"""Quick looks at the data: seeded smoke samples and table heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicelens.operators.sampling import head_rows, sample_exact
from devicelens.sources.tables import Tables


def smoke_sample(spark: SparkSession, root: str, n: int = 50, seed: int = 0) -> DataFrame:
    """Exactly ``n`` device events drawn without replacement, reproducible by seed."""
    return sample_exact(Tables(spark, root).device_events(ordered=True), n, seed)


def table_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` app-event rows in delivery order."""
    return head_rows(Tables(spark, root).app_events(ordered=True), n)
