"""Relational operators on small hand-built rows, including awkward ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from devicelens.operators import usage as U
from devicelens.operators.dedup import keep_first
from devicelens.operators.ranking import dense_codes, rank_within_groups, with_position
from devicelens.operators.sampling import head_rows, sample_exact
from devicelens.sources.tables import with_file_order


def test_keep_first_takes_earliest_row_with_nulls_and_repeats(spark):
    rows = [("1", "ab", "c", 0), ("1", "zz", "y", 1), ("2", "a", "bc", 2), ("3", "华为", None, 3),
            ("1", "ab", "c", 4), ("3", "华为", "x", 5), ("-9000000000000000001", "ab", "d", 6)]
    df = spark.createDataFrame(rows, "device_id string, phone_brand string, device_model string, _ord long")
    got = {r.device_id: (r.phone_brand, r.device_model) for r in keep_first(df, "device_id").collect()}
    assert got == {"1": ("ab", "c"), "2": ("a", "bc"), "3": ("华为", None), "-9000000000000000001": ("ab", "d")}


@pytest.fixture
def several_partitions(spark):
    """Adaptive execution would join the small partitions of a test into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_rank_within_groups_matches_sorting(spark, several_partitions):
    rows = [(g, (i * 7919) % 1000) for g in ("a", "b", None) for i in range(300 if g == "a" else 40)]
    df = spark.createDataFrame(rows, "g string, o long").dropDuplicates()
    ranked = rank_within_groups(df, ["g"], ["o"], rank_col="r", count_col="n")
    got = {(r.g, r.o): (r.r, r.n) for r in ranked.collect()}
    by_group = {}
    for g, o in set(rows):
        by_group.setdefault(g, []).append(o)
    for g, os_ in by_group.items():
        for i, o in enumerate(sorted(os_)):
            assert got[(g, o)] == (i + 1, len(os_))


def test_delivery_order_over_files_and_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ordered")
    for part in range(3):
        spark.range(part * 100, part * 100 + 100, numPartitions=1).write.parquet(f"{path}/part={part}")
    df = with_file_order(spark.read.parquet(path)).withColumn("g", F.col("id") % 2)
    assert all(r.position == r.id for r in with_position(df).collect())
    ranked = rank_within_groups(df, ["g"], ["_ord"], rank_col="r", count_col="n", rows_per_block=30)
    assert all((r.r, r.n) == (r.id // 2 + 1, 150) for r in ranked.collect())
    assert [r.id for r in head_rows(df, 120).orderBy("position").collect()] == list(range(120))


def test_dense_codes_over_several_partitions(spark, several_partitions):
    values = spark.range(5000).select(F.hex("id").alias("v"))
    assert dense_codes(values, "v").select(F.spark_partition_id().alias("p")).distinct().count() > 1
    got = [r.v for r in dense_codes(values.union(values), "v").orderBy("code").collect()]
    assert got == sorted(f"{i:X}" for i in range(5000))


def test_dense_codes_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a ",), ("A",), (None,), ("a",), ("b",), ("华",)], "v string")
    got = [tuple(r) for r in dense_codes(df, "v").orderBy("code").collect()]
    assert got == [("A", 0), ("a", 1), ("a ", 2), ("b", 3), ("华", 4)]


def test_sample_exact_is_exact_and_reproducible(spark):
    df = spark.range(1000).withColumn("_ord", F.col("id"))
    a = sorted(r.id for r in sample_exact(df, 50, seed=3).collect())
    b = sorted(r.id for r in sample_exact(df, 50, seed=3).collect())
    c = sorted(r.id for r in sample_exact(df, 50, seed=4).collect())
    assert len(a) == 50 and len(set(a)) == 50 and a == b and a != c
    assert sample_exact(df.limit(7), 50).count() == 7


def test_head_rows_keeps_repeats_in_order(spark):
    df = spark.createDataFrame([(5, "x", 2), (5, "x", 0), (1, "y", 1)], "a int, b string, _ord long")
    got = [tuple(r) for r in head_rows(df, 2).collect()]
    assert got == [(1, 5, "x"), (2, 1, "y")]


def test_app_rows_are_dealt_by_event_before_repeats_are_removed(spark, monkeypatch):
    """A task's memory must not grow with the rows that a stored table packs into one input task."""
    monkeypatch.setattr(U, "ROWS_PER_TASK", 50)
    rows = [(event, app, 1, app % 2) for event in range(500) for app in (1, 2, 2)]
    stored = spark.createDataFrame(rows, "event_id long, app_id long, is_installed int, is_active int").coalesce(1)
    for pairs in (U.event_apps(stored), U.app_pairs(stored)):
        sizes = pairs.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert sum(sizes) == 1000 and len(sizes) == 30 and max(sizes) < 100


def test_labels_of_device_apps_count_events_once_and_keep_null_labels(spark):
    app_events = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8), (3, 9), (4, 7)], "event_id long, app_id long")
    events = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "event_id long, device_id string")
    labels = spark.createDataFrame([(7, 70), (7, 70), (7, None), (8, 80)], "app_id long, label_id long")
    got = {tuple(r) for r in U.with_labels(U.device_apps(app_events, events), labels).collect()}
    assert got == {("a", 7, 2, 70), ("a", 7, 2, None), ("a", 8, 1, 80)}


def test_app_weights_come_to_the_events(spark):
    """However large Spark takes the weights to be, the rows of a hot app stay spread over their events."""
    apps = spark.range(40).selectExpr("id as event_id", "7L as app_id", "1 as is_installed", "0 as is_active")
    labels = spark.createDataFrame([(7, 1), (7, 2), (7, 2)], "app_id long, label_id long")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        usage = U.event_usage(apps, labels)
        assert "SortMergeJoin" not in usage._jdf.queryExecution().executedPlan().toString()
        assert {r.app_rows for r in usage.collect()} == {2}
    finally:
        spark.conf.set(name, before)
