"""Incremental maintenance of the per-device feature table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.operators.devices import listed_devices
from devicelens.operators.ranking import with_position
from devicelens.session import scratch_path
from devicelens.sources.tables import ORDER_COL, Tables
from devicelens.streaming.folders import append_rows, read_folder
from devicelens.streaming.jobs import DeviceUsageState

PROGRESS = "events bigint, app_events bigint"


def rows_applied(spark: SparkSession, state_dir: str) -> tuple[int, int]:
    """How many rows of device_events and app_events the state holds already."""
    last = F.max(F.struct("events", "app_events")).alias("last")
    found = read_folder(spark, f"{state_dir}/progress", PROGRESS).agg(last).select("last.*").first()
    return found.events or 0, found.app_events or 0


def apply_increments(spark: SparkSession, state_dir: str, events: DataFrame, app_events: DataFrame,
                     app_labels: DataFrame, slices: int, stop_after: int | None = None) -> int:
    """Apply the rows not yet applied, in that many consecutive slices of delivery order; returns the slices applied.

    Rows that were added behind the others since the last run are among them.
    """
    state = DeviceUsageState(spark, state_dir, app_labels)
    tables, done = (events, app_events), rows_applied(spark, state_dir)
    left = [df.count() - n for df, n in zip(tables, done)]
    if not any(left):
        return 0
    placed = [with_position(df) for df in tables]
    todo = range(slices)[:stop_after]
    for i in todo:
        starts, ends = ([n + rows * at // slices for n, rows in zip(done, left)] for at in (i, i + 1))
        state.apply(*[df.where((F.col("position") >= a) & (F.col("position") < b)).drop("position", ORDER_COL)
                      for df, a, b in zip(placed, starts, ends)], batch=sum(ends))
        append_rows(spark.createDataFrame([tuple(ends)], PROGRESS), f"{state_dir}/progress")
    return len(todo)


def device_feature_upsert(spark: SparkSession, root: str, slices: int = 4, state_dir: str | None = None) -> DataFrame:
    """Per-device event count and label-grain app rows, kept current by increments.

    device_events and app_events are cut into consecutive slices of their
    delivery order; each slice replaces the stored rows of the devices it touches,
    and the final table equals a full rebuild.  With a kept ``state_dir`` a run goes
    on after the last slice applied; replaying a slice changes nothing.
    """
    t = Tables(spark, root)
    state_dir = state_dir or scratch_path(spark, "device_features", uuid.uuid4().hex)
    apply_increments(spark, state_dir, t.device_events(ordered=True), t.app_events(ordered=True), t.app_labels(), slices)
    devices = listed_devices(t.train_devices(), t.test_devices()).select("device_id")
    out = devices.join(DeviceUsageState(spark, state_dir, t.app_labels()).result(), "device_id", "left")
    return out.select("device_id", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("event_count"),
                      F.coalesce(F.col("app_rows"), F.lit(0)).cast("bigint").alias("app_rows"))
