"""What streaming jobs keep between batches: ordinary Parquet folders to which every batch appends.

A batch that was stopped half-way is run again and may append rows a second time.  Facts (an event belongs to
a device) are therefore read as a set, and results carry the number of the batch that computed them, so that
readers take the newest row of each key.  Nothing written is ever changed: a small batch writes little, however
long the history is.  To shorten a long history, write what its readers see to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the folder, which starts out empty."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def append_results(rows: DataFrame, path: str, batch: int) -> None:
    """Append the new rows of the keys that a batch changed; batch numbers rise."""
    append_rows(rows.withColumn(BATCH, F.lit(batch).cast("bigint")), path)


def newest_results(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the last batch that changed it.  Null is a key like any other."""
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


def read_results(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a job that appends its results to ``path``."""
    return newest_results(spark.read.parquet(path), keys)
