"""CSV deliveries come back as they were written."""

from __future__ import annotations

import uuid

from devicelens.plans.csv_jobs import import_csv_tables
from devicelens.sources.csv_tables import FORMAT
from devicelens.sources.tables import with_file_order, write_in_file_order

# Made up for the test: ids, names and notes with everything that CSV readers tend to change.
ROWS = [("-1234567890123456789", "小米", " outer ", "1", "0.5", "2016-05-01 00:00:00.000001", "007", None, "31"),
        (None, None, None, None, None, None, None, None, None),
        ("5", "", 'a "quoted", text', "-20", "3", "2016-05-01 10:00:00", "8", None, None),
        ("5", "", 'a "quoted", text', "-20", "3", "2016-05-01 10:00:00", "8", None, None),
        ("6", "HTC", "two\nlines\r\nand \\ more", "9", "1e-7", None, "9", None, "127")]
NAMES = ["device_id", "phone_brand", "note", "whole", "number", "moment", "padded", "nothing", "age"]


def test_import_keeps_values_order_and_types(spark, scratch_dir):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    df = spark.createDataFrame(ROWS, ", ".join(f"{n} string" for n in NAMES))
    df.coalesce(1).write.options(**FORMAT | {"nullValue": ""}).csv(f"{root}/in/mixed.csv")
    df.select("device_id").coalesce(1).write.options(**FORMAT).csv(f"{root}/in/single.csv")
    df.limit(0).write.options(**FORMAT).csv(f"{root}/in/empty.csv")
    report = {(r.table_name, r.column_name): r for r in
              import_csv_tables(spark, f"{root}/in", f"{root}/out", ["mixed", "single", "empty"]).collect()}
    types = {n: report["mixed", n].data_type for n in NAMES}
    assert types == {"device_id": "string", "phone_brand": "string", "note": "string", "whole": "bigint",
                     "number": "double", "moment": "timestamp", "padded": "string", "nothing": "string", "age": "tinyint"}
    back = spark.read.parquet(f"{root}/out/mixed.parquet").collect()
    assert [r[:3] for r in back] == [r[:3] for r in ROWS]
    assert [r.moment.microsecond for r in back if r.moment] == [1, 0, 0]
    assert [r.number for r in back] == [0.5, None, 3.0, 3.0, 1e-7]
    brand = report["mixed", "phone_brand"]
    assert (brand.rows, brand.non_null, brand.distinct_values, brand.characters) == (5, 4, 3, 5)
    assert report["mixed", "nothing"].characters == 0 and report["mixed", "whole"].characters is None
    assert [r[0] for r in spark.read.parquet(f"{root}/out/single.parquet").collect()] == [r[0] for r in ROWS]
    assert report["empty", "note"].rows == 0


def test_delivery_order_is_kept_by_moving_blocks(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    # Files of uneven sizes, which a scan reads in another order than that of their names.
    numbers = spark.range(60_000, numPartitions=1).selectExpr("id", "if(id % 7 = 0, null, string(id)) as `a.b`", "timestamp_micros(id) as at")
    for part, (start, end) in enumerate([(0, 100), (100, 45_000), (45_000, 45_010), (45_010, 60_000)]):
        numbers.where(f"id >= {start} and id < {end}").write.parquet(f"{path}/part={part}")
    stored = with_file_order(spark.read.parquet(path).drop("part"))
    plans = []

    def check(ordered):
        assert ordered.dtypes == numbers.dtypes and ordered.collect() == numbers.collect()
        plans.append(ordered._jdf.queryExecution().executedPlan().toString())

    write_in_file_order(stored, check)
    assert "MapInArrow" in plans[0].split("Exchange rangepartitioning")[1]  # rows are packed before they move
