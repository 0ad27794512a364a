"""Helpers shared by the corpus operators: text mapping, lineage cuts, offsets, connected components."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string
from pyspark.sql.window import Window

from devicelens.session import ensure_checkpoint_dir

CHUNK = 512  # texts handed to a function at once


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder, so that a lost executor costs no more than the step after this one.

    The folder is ``spark.checkpoint.dir``. A session on one machine may leave it unset and gets a
    temporary folder; a cluster may not.
    """
    spark = df.sparkSession
    if not ensure_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def hash_part(*columns: str) -> Column:
    """A number from 0 to below 1 for each row, from its hash; fine enough to choose a few of trillions of rows."""
    million, hashed = F.lit(1_000_000), F.xxhash64(*columns)
    return (F.pmod(hashed, million) + F.pmod(F.floor(hashed / million), million) / million) / million


def map_texts(df: DataFrame, text: str, build: Callable[[], Callable[[list], dict]], added: str,
              drop_text: bool = True) -> DataFrame:
    """Add the columns that a function derives from lists of texts (null stays None).

    build() runs once a task and returns that function, whose result maps each added column to a list.
    A column of the input that an added column replaces is dropped.
    """
    new = _parse_datatype_string(added)
    keep = [c for c in df.columns if c not in new.names and not (drop_text and c == text)]
    schema = StructType([df.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                made = function(part.column(text).to_pylist())
                columns = [part.column(c).cast(arrow.field(c).type) for c in keep]
                columns += [pa.array(made[f.name], type=arrow.field(f.name).type) for f in new.fields]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    wanted = keep if text in keep else [*keep, text]
    return df.select(*[F.col(f"`{c}`") for c in wanted]).mapInArrow(run, schema)


def running_offset(df: DataFrame, group: str, size: str, order: list[str], name: str,
                   rows_per_bucket: int = 20_000) -> DataFrame:
    """Add the sum of ``size`` over the rows of the group that stand before a row.

    Rows stand by a hash bucket and then by ``order``. Each bucket is summed on its own and moved by the
    totals of the buckets before it, so a group may hold any share of the rows. Null is a group.
    """
    buckets = max(1, df.count() // rows_per_bucket)
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    totals = df.groupBy(group, "_bucket").agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    joined = df.join(totals, df[group].eqNullSafe(totals["_group"]) & (df["_bucket"] == totals["_b"]))
    return (joined.withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
            .drop("_bucket", "_group", "_b", "_before", "_inside"))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; a label is the smallest position of its group."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped


@contextmanager
def without_inferred_constraints(spark: SparkSession) -> Iterator[None]:
    """For loops of joins: a checkpoint keeps what Spark inferred about its columns, which multiplies each round."""
    name = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), both long; root is the smallest node reachable.

    Each round hooks every remaining node to its smallest neighbour, follows the hooks to their end and keeps
    the links between different ends, at most half as many nodes. Only aggregates and joins run, so a hub with any number of links is
    never gathered.
    """
    with without_inferred_constraints(spark):
        return _components(spark, links)


def _components(spark: SparkSession, links: DataFrame) -> DataFrame:
    both = lambda df: df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ordered = lambda df: both(df).where("a < b").distinct()
    links = cut(ordered(links))
    roots = None
    while not links.isEmpty():
        itself = both(links).select("a", F.col("a").alias("b"))
        hooks = both(links).union(itself).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        moved = True
        while moved:  # each turn doubles the distance a node looks ahead
            onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("_onward"))
            ahead = cut(hooks.join(onward, "root").select("node", F.col("_onward").alias("root"),
                                                          (F.col("_onward") != F.col("root")).alias("_moved")))
            moved = not ahead.where("_moved").isEmpty()
            hooks = ahead.drop("_moved")
        to = hooks.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
        if roots is None:
            roots = hooks
        else:
            roots = roots.join(to, roots["root"] == to["_from"], "left") \
                .select("node", F.coalesce("_to", "root").alias("root"))
        for end in ("a", "b"):
            links = links.join(to, links[end] == to["_from"]).drop(end, "_from").withColumnRenamed("_to", end)
        links = cut(ordered(links))
        roots = cut(roots)
    if roots is None:
        return spark.createDataFrame([], "node long, root long")
    return roots
