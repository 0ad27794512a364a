"""Data checks: profiles, distinct counts, key uniqueness, orphans, join fan-out.

Each check is one aggregation pass per table (plus the joins it needs) and
returns a small report DataFrame; no table is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_row(row_df: DataFrame, table: str, values: Sequence[tuple[str, str]], value_name: str,
                 extra: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Turn a one-row aggregate into one row per column."""
    entries = []
    for i, (column, alias) in enumerate(values):
        fields = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                  F.col(f"`{alias}`").alias(value_name)]
        for name, vals in (extra or {}).items():
            fields.append(F.lit(vals[i]).alias(name))
        entries.append(F.struct(*fields))
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact distinct values per column; a null, if present, counts as one more value."""
    frames = []
    for name, df in tables.items():
        aggs, values = [], []
        for i, c in enumerate(df.columns):
            alias = f"d{i}"
            aggs.append((F.count_distinct(F.col(f"`{c}`")) +
                         F.max(F.col(f"`{c}`").isNull().cast("int"))).alias(alias))
            values.append((c, alias))
        frames.append(_unpivot_row(df.agg(*aggs), name, values, "distinct_values"))
    return _union(frames).withColumn("distinct_values", F.col("distinct_values").cast("bigint"))


def approx_column_distinct_counts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass per table."""
    frames = []
    for name, df in tables.items():
        aggs, values = [], []
        for i, c in enumerate(df.columns):
            alias = f"a{i}"
            aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(alias))
            values.append((c, alias))
        frames.append(_unpivot_row(df.agg(*aggs), name, values, "approx_distinct"))
    return _union(frames).withColumn("approx_distinct", F.col("approx_distinct").cast("bigint"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: position, Spark type name, table rows and non-null rows."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)]
        values = [(f.name, f"n{i}") for i, f in enumerate(fields)]
        extra = {"position": [i + 1 for i in range(len(fields))],
                 "data_type": [f.dataType.simpleString() for f in fields]}
        row = df.agg(*aggs)
        prof = _unpivot_row(row.select("*", F.col("_rows")), name, values, "non_null", extra)
        rows = row.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"))
        frames.append(prof.join(rows, "table_name"))
    return _union(frames).select("table_name", "column_name", F.col("position").cast("int"),
                                 "data_type", F.col("rows").cast("bigint"),
                                 F.col("non_null").cast("bigint"))


def key_uniqueness(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys, keys on more than one row and distinct whole rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    key_stats = per_key.agg(F.sum("_n").cast("bigint").alias("rows"),
                            F.count(F.lit(1)).alias("distinct_keys"),
                            F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    name = F.lit(table).alias("table_name")
    return key_stats.select(name, F.lit(",".join(keys)).alias("key_columns"), "*") \
        .join(rows.select(name, "*"), "table_name")


def key_uniqueness_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    return _union([key_uniqueness(df, n, keys[n]) for n, df in tables.items()]).select(
        "table_name", "key_columns", "rows", "distinct_keys", "repeated_keys", "distinct_rows")


def orphan_check(relation: str, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` has no match in ``keys`` (anti join)."""
    checked = rows.agg(F.count(F.lit(1)).alias("checked_rows"))
    orphans = rows.join(keys.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
    name = F.lit(relation).alias("relation")
    return checked.select(name, "*").join(orphans.select(name, "*"), "relation")
