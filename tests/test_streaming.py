"""Stored results, incremental device usage and hourly audience on small hand-built rows."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from devicelens.plans.incremental_jobs import apply_increments
from devicelens.sources.tables import with_file_order
from devicelens.streaming import jobs
from devicelens.streaming.folders import append_results, read_results
from devicelens.streaming.jobs import DeviceUsageState
from devicelens.streaming.scoring import DeviceScores

EV = "event_id long, device_id string"
AE = "event_id long, app_id long, is_installed int, is_active int"


def test_readers_see_the_newest_row_of_each_key(spark, scratch_dir):
    path = os.path.join(scratch_dir, "results")
    rows = lambda *found: spark.createDataFrame(found, "k string, l int, v int")
    append_results(rows(("a", 1, 1), ("b", None, 2), (None, None, 3)), path, 0)
    for _ in range(2):  # the second time is a replay
        append_results(rows(("b", None, None), ("c", 3, 3), (None, None, 4)), path, 1)
    assert {tuple(r) for r in read_results(spark, path, ["k", "l"]).collect()} == \
        {("a", 1, 1), ("b", None, None), ("c", 3, 3), (None, None, 4)}
    assert read_results(spark, path, ["k", "l"]).count() == 4


def test_device_usage_any_arrival_order(spark, scratch_dir):
    labels = spark.createDataFrame([(100, 7), (100, 8), (101, 8), (100, 7)], "app_id long, label_id long")
    events = [(10, "1"), (11, "1"), (12, "2"), (13, "5"), (10, "1")]
    apps = [(10, 100, 1, 0), (10, 101, 1, 1), (11, 102, 1, 1), (13, 100, 0, 0), (10, 100, 1, 1)]
    # apps of event 13 arrive before the event, events 10-12 before their apps
    state = DeviceUsageState(spark, os.path.join(scratch_dir, "usage"), labels)
    state.apply(spark.createDataFrame(events[:3], EV), spark.createDataFrame(apps[3:4], AE), 0)
    state.apply(spark.createDataFrame([], EV), spark.createDataFrame(apps[:3], AE), 1)
    for _ in range(2):  # the second time is a replay
        state.apply(spark.createDataFrame(events[3:], EV), spark.createDataFrame(apps[4:], AE), 2)
    got = sorted(tuple(r) for r in state.result().collect())
    # device 1: events 10, 11; app rows 2 + 1 + 1 = 4; active: 100 (flag seen on the repeat) 2 + 101 1 + 102 1
    assert got == [("1", 2, 4, 4), ("2", 1, 0, 0), ("5", 1, 2, 0)]


def test_an_increment_counts_only_the_events_it_names(spark, scratch_dir):
    labels = spark.createDataFrame([(100, 7), (100, 8)], "app_id long, label_id long")
    folder = os.path.join(scratch_dir, "increments")
    state = DeviceUsageState(spark, folder, labels)
    state.apply(spark.createDataFrame([(10, "1"), (11, "1"), (12, "2")], EV),
                spark.createDataFrame([(10, 100, 1, 1), (11, 100, 1, 0), (12, 101, 1, 1)], AE), 0)
    state.apply(spark.createDataFrame([], EV), spark.createDataFrame([(11, 101, 1, 1), (13, None, 1, 1)], AE), 1)
    counts = spark.read.parquet(f"{folder}/counts").where("batch = 1").groupBy("event_id").max("app_rows", "active_rows")
    assert sorted(map(tuple, counts.collect())) == [(11, 3, 1), (13, 1, 1)]
    results = spark.read.parquet(f"{folder}/devices").where("batch = 1").drop("batch")
    assert [tuple(r) for r in results.collect()] == [("1", 2, 5, 3)]


def test_a_stop_between_any_two_writes_loses_nothing(spark, scratch_dir, monkeypatch):
    labels = spark.createDataFrame([(100, 7), (100, 8)], "app_id long, label_id long")
    events = spark.createDataFrame([(10, "1"), (11, "2")], EV)
    apps = spark.createDataFrame([(10, 100, 1, 1), (11, 101, 1, 0)], AE)
    later = spark.createDataFrame([(12, "1")], EV), spark.createDataFrame([(11, 100, 1, 1)], AE)
    append = jobs.append_rows
    for stop in range(2):
        folder = os.path.join(scratch_dir, f"stopped-{stop}")
        state = DeviceUsageState(spark, folder, labels)
        state.apply(events, apps, 0)
        before = {f for f in glob.glob(f"{folder}/*/*.parquet")}
        left = [stop]

        def stopping(*args):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            append(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(jobs, "append_rows", stopping)
            state.apply(*later, 1)
        assert sorted(map(tuple, state.result().collect())) == [("1", 1, 2, 2), ("2", 1, 1, 0)]
        state.apply(*later, 1)
        assert sorted(map(tuple, state.result().collect())) == [("1", 2, 2, 2), ("2", 1, 3, 2)]
        assert before <= {f for f in glob.glob(f"{folder}/*/*.parquet")}  # the history is not written anew


def test_apps_of_an_event_are_one_row_of_state_on_disk(spark, scratch_dir):
    base = os.path.join(scratch_dir, "apps")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    def land(*rows):
        spark.createDataFrame(rows, AE).write.mode("append").parquet(f"{base}/in")
        query = jobs.event_app_counts(spark, f"{base}/in", f"{base}/out", f"{base}/progress")
        query.awaitTermination()
        [state] = query.recentProgress[0]["stateOperators"]
        assert state["numRowsUpdated"] == len({r[0] for r in rows}) and any("rocksdb" in m for m in state["customMetrics"])
        return {tuple(r) for r in read_results(spark, f"{base}/out", ["event_id"]).collect()}

    assert land((1, 7, 1, 0), (1, 8, 1, 1), (2, 7, 0, 0), (1, 7, 1, 0)) == {(1, 2, 1, 2), (2, 1, 0, 0)}
    assert land((1, 7, 1, 1), (1, 9, 0, 0), (3, 7, 1, 1)) == {(1, 3, 2, 2), (2, 1, 0, 0), (3, 1, 1, 1)}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_hours_are_corrected_by_late_events(spark, scratch_dir):
    base = os.path.join(scratch_dir, "hours")
    train = spark.createDataFrame([("1", "F-24"), ("2", "F-24")], "device_id string, grp string")
    columns = "event_id long, device_id string, event_time timestamp, longitude double, latitude double"
    at = lambda hour, minute: datetime(2026, 3, 1, hour, minute, tzinfo=timezone.utc)

    def land(*rows):
        spark.createDataFrame([(*r, 0.0, 0.0) for r in rows], columns).coalesce(1).write.mode("append").parquet(f"{base}/in")
        jobs.hourly_audience(spark, f"{base}/in", train, f"{base}/out", f"{base}/progress").awaitTermination()
        found = read_results(spark, f"{base}/out", ["hour", "grp"]).select(F.unix_seconds("hour"), "grp", "events", "devices")
        start = int(at(0, 0).timestamp())
        return {((r[0] - start) / 3600, r[1]): (r[2], r[3]) for r in found.collect()}

    assert land((1, "1", at(5, 59)), (2, "1", at(5, 0)), (3, "9", at(5, 1)), (None, "1", at(5, 2)), (4, "2", None)) == \
        {(5, "F-24"): (2, 1), (5, None): (1, 1)}
    assert land((1, "1", at(5, 59)), (5, "2", at(5, 30)), (6, None, at(5, 3)), (7, "2", at(6, 0))) == \
        {(5, "F-24"): (3, 2), (5, None): (2, 1), (6, "F-24"): (1, 1)}
    assert not os.path.exists(f"{base}/progress/state")  # known events are a table, not state asked for each event


def test_increments_resume_and_pick_up_new_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "growing")

    def deliver(part):
        ids = spark.range(part * 20, part * 20 + 20, numPartitions=1)
        ids.select(F.col("id").alias("event_id"), (F.col("id") % 3).cast("string").alias("device_id")) \
            .write.parquet(f"{root}/events/part={part}")
        ids.select(F.col("id").alias("event_id"), F.lit(5).cast("long").alias("app_id"), F.lit(1).alias("is_installed"),
                   F.lit(1).alias("is_active")).write.parquet(f"{root}/apps/part={part}")

    def run(**options):
        labels = spark.createDataFrame([], "app_id long, label_id long")
        tables = [with_file_order(spark.read.parquet(f"{root}/{name}")) for name in ("events", "apps")]
        applied = apply_increments(spark, f"{root}/state", *tables, labels, slices=3, **options)
        found = DeviceUsageState(spark, f"{root}/state", labels).result()
        return applied, sorted((r.device_id, r.events, r.app_rows) for r in found.collect())

    deliver(0)
    assert run(stop_after=1) == (1, [("0", 2, 2), ("1", 2, 2), ("2", 2, 2)])
    assert run() == (3, [("0", 7, 7), ("1", 7, 7), ("2", 6, 6)])
    assert run()[0] == 0
    deliver(1)
    assert run() == (3, [("0", 14, 14), ("1", 13, 13), ("2", 13, 13)])


class ShowFeatures:
    """Stands in for a model: its probabilities are the features themselves."""

    def transform(self, df):
        return df.withColumn("probs", F.array(F.coalesce(F.length("phone_brand"), F.lit(-1)), "event_count"))


def test_scores_follow_brand_rows_and_events(spark, scratch_dir):
    devices = spark.createDataFrame([("1",), ("2",), ("3",)], "device_id string")
    scores = DeviceScores(spark, os.path.join(scratch_dir, "scores"), devices, ShowFeatures())
    brands = lambda *rows: spark.createDataFrame(rows, "device_id string, phone_brand string, device_model string, _ord int")
    events = lambda *rows: spark.createDataFrame(rows, EV)
    found = lambda: {r.device_id: tuple(r.probs) for r in scores.result().collect()}
    scores.apply(brands(), events((1, "2"), (2, "9")), 0)
    assert found() == {"1": (-1, 0), "2": (-1, 1), "3": (-1, 0)}
    for _ in range(2):  # the second time is a replay
        scores.apply(brands(("1", "ab", "x", 2), ("1", "abc", "x", 1)), events((1, "2"), (3, "2"), (3, "2")), 1)
        assert found() == {"1": (3, 0), "2": (-1, 2), "3": (-1, 0)}
    scores.apply(brands(("1", "later", "x", 3), ("2", None, "x", 4)), events((4, "1")), 2)
    assert found() == {"1": (3, 1), "2": (-1, 2), "3": (-1, 0)}
