"""Cheap approximate statistics for full-scale profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.operators import usage as U
from devicelens.sources.tables import Tables

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_apps_per_device(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ count of distinct apps over each device's events.

    Rows are dealt by device first: a sketch takes kilobytes, more than the few
    rows of most devices, so a task holds only those of its own devices.
    """
    t = Tables(spark, root)
    events = U.event_devices(t.device_events())
    apps = t.app_events().select("event_id", "app_id").join(events, "event_id").select("device_id", "app_id")
    return apps.repartition(U.tasks_for(t.app_events()), "device_id").groupBy("device_id") \
        .agg(F.approx_count_distinct("app_id", rsd).cast("bigint").alias("approx_apps"))


def approx_app_popularity(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Apps on at least ``share`` of app-event rows, with their row counts.

    A grouped count with map-side combining: the hot app is counted inside
    every task and only one partial count per task is shuffled.  The counts
    reported are exact, well inside the error the purpose allows.
    """
    ae = Tables(spark, root).app_events()
    total = ae.agg(F.count(F.lit(1))).scalar()
    counts = ae.groupBy("app_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def approx_apps_per_event_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of distinct apps per event (rank error about 1/accuracy)."""
    ae = Tables(spark, root).app_events()
    per_event = ae.select("event_id", "app_id").distinct().groupBy("event_id") \
        .agg(F.count(F.lit(1)).alias("x"))
    qs = per_event.agg(F.percentile_approx("x", QUANTILES, accuracy).alias("v"))
    return qs.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                            F.col("v").alias("apps"))).alias("z")) \
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.apps").cast("bigint").alias("apps"))
