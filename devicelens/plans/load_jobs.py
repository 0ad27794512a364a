"""Typed load: read each source table with its declared types and quarantine invalid rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.session import scratch_path
from devicelens.sources.tables import DECLARED_TYPES, TABLE_NAMES, table_path

FLAG_COLS = ("is_installed", "is_active", "game")


def _declared(name: str, columns: list[str]) -> dict[str, str]:
    types = dict(DECLARED_TYPES[name])
    if name == "submission_template":
        types.update({c: "double" for c in columns if c != "device_id"})
    return types


def typed_with_flag(raw: DataFrame, name: str) -> DataFrame:
    """Cast declared columns (try_cast, so a bad value becomes null) and add ``_invalid``.

    A row is invalid when its first column is null, a flag is not 0 or 1, age
    is null or outside 0..127, or a declared cast fails.
    """
    types = _declared(name, raw.columns)
    cols, failed = [], []
    for c in raw.columns:
        t = types.get(c)
        if t and raw.schema[c].dataType.simpleString() != t:
            cols.append(F.col(c).try_cast(t).alias(c))
            failed.append(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull())
        else:
            cols.append(F.col(c))
    invalid = F.col(raw.columns[0]).isNull()
    for f in FLAG_COLS:
        if f in raw.columns:
            invalid = invalid | F.col(f).isNull() | ~F.col(f).cast("string").isin("0", "1")
    if "age" in raw.columns:
        age = F.col("age").try_cast("int")
        invalid = invalid | age.isNull() | (age < 0) | (age > 127)
    for f in failed:
        invalid = invalid | f
    return raw.select(*cols, F.coalesce(invalid, F.lit(True)).alias("_invalid"),
                      F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns])).alias("_raw"))


def load_typed_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each table's valid rows as a typed table and its invalid rows to a side table; report counts.

    Rows are not deduplicated and values pass through unchanged.  Counts are
    read back from the written tables.
    """
    out = out_dir or scratch_path(spark, "typed_tables", uuid.uuid4().hex)
    quarantine = f"{out}/_quarantine"
    reports = []
    for name in TABLE_NAMES:
        raw = spark.read.parquet(table_path(root, name))
        flagged = typed_with_flag(raw, name)
        flagged.where(~F.col("_invalid")).drop("_invalid", "_raw").write.mode("overwrite").parquet(f"{out}/{name}")
        (flagged.where(F.col("_invalid")).select(F.col("_raw").alias("row"))
         .write.mode("overwrite").parquet(f"{quarantine}/table_name={name}"))
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        reports.append(read.select(F.lit(name).alias("table_name"), "rows_read")
                       .join(written.select(F.lit(name).alias("table_name"), "rows_written"), "table_name"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    q = spark.read.schema("row string, table_name string").parquet(quarantine).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return report.join(q, "table_name", "left").select(
        "table_name", "rows_read", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"),
        "rows_written")
