"""Importing a CSV delivery into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.sources.csv_tables import read_csv_typed
from devicelens.sources.tables import TABLE_NAMES, table_path, write_in_file_order


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Type, rows, values, distinct values and characters of every column, one row each."""
    entries = []
    for name, kind in df.dtypes:
        c = F.col(f"`{name}`")
        characters = F.coalesce(F.sum(F.length(c)), F.lit(0)) if kind == "string" else F.lit(None)
        entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                                F.count(F.lit(1)).alias("rows"), F.count(c).alias("non_null"),
                                F.count_distinct(c).alias("distinct_values"),
                                characters.cast("bigint").alias("characters")))
    return df.agg(F.array(*entries).alias("entries")).select(F.lit(table_name).alias("table_name"), F.inline("entries"))


def import_csv_tables(spark: SparkSession, csv_root: str, out_dir: str, names: list[str] = TABLE_NAMES) -> DataFrame:
    """Write each CSV table (a folder or file ``<name>.csv``) as typed Parquet in delivery order; report its columns."""
    reports = []
    for name in names:
        typed = read_csv_typed(spark, f"{csv_root}/{name}.csv")
        write_in_file_order(typed, lambda rows: rows.write.parquet(table_path(out_dir, name)))
        reports.append(describe_columns(spark.read.parquet(table_path(out_dir, name)), name))
    return reduce(DataFrame.unionByName, reports)
