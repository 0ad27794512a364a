"""Approximate jobs stay inside their stated error bounds (checked against exact DuckDB answers)."""

from __future__ import annotations

from devicelens.operators import usage as U
from devicelens.plans import approx_jobs, profile_jobs

from compare import duck
from conftest import data_root


def test_app_popularity_bounds(spark):
    path = data_root("sf0.01")
    con = duck(path)
    n = con.execute("select count(*) from app_events").fetchone()[0]
    exact = dict(con.execute("select app_id, count(*) from app_events group by 1").fetchall())
    got = {r.app_id: r.approx_rows for r in approx_jobs.approx_app_popularity(spark, path).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(v - exact[a]) <= 0.001 * n for a, v in got.items())


def test_apps_per_event_quantiles_ranks(spark):
    path = data_root("sf0.01")
    xs = sorted(x for (x,) in duck(path).execute(
        "select count(distinct app_id) from app_events group by event_id").fetchall())
    e = len(xs)
    rows = sorted((r.q, r.apps) for r in approx_jobs.approx_apps_per_event_quantiles(spark, path).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99, 0.999]
    assert all(a <= b for (_, a), (_, b) in zip(rows, rows[1:]))
    for q, v in rows:
        assert sum(x < v for x in xs) / e <= q + 0.001
        assert sum(x <= v for x in xs) / e >= q - 0.001


def test_distinct_apps_per_device_within_tolerance(spark):
    path = data_root("sf0.01")
    exact = dict(duck(path).execute(
        "select d.device_id, count(distinct a.app_id) from (select distinct event_id, device_id from device_events) d "
        "join app_events a using (event_id) group by 1").fetchall())
    got = {r.device_id: r.approx_apps for r in approx_jobs.approx_distinct_apps_per_device(spark, path).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d] - x) <= 0.1 * x for d, x in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[d] - x) <= 0.3 * x for d, x in exact.items())


def test_approx_column_distinct_within_five_percent(spark):
    path = data_root("sf0.01")
    con = duck(path)
    for r in profile_jobs.approx_column_distinct_counts(spark, path).collect():
        exact = con.execute(f'select count(distinct "{r.column_name}") from {r.table_name}').fetchone()[0]
        if exact <= 2:
            assert r.approx_distinct == exact
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, (r, exact)


def test_sketches_of_devices_are_spread_over_tasks_by_the_number_of_rows(spark, monkeypatch):
    path = data_root("sf0.01")
    monkeypatch.setattr(U, "ROWS_PER_TASK", 2_000)
    rows = spark.read.parquet(f"{path}/app_events.parquet").count()
    assert approx_jobs.approx_distinct_apps_per_device(spark, path).rdd.getNumPartitions() == rows // 2_000
