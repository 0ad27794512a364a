"""Exact ranks within groups without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to a single task, so one class holding a third of the devices would
be ranked by one core.  Here the (g, o) key space is cut into ordered blocks.
Rows are ranked inside their block, and each block's offset is the number of
rows of the same group in earlier blocks, from a small per-block count table.

In delivery order a block is a run of row numbers of one file.  For other keys,
such as the values of a vocabulary, a block is a partition of a range-partitioned
sort, written to the checkpoint folder so that a lost task cannot move its ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelens.operators.joins import sized_broadcast
from devicelens.session import ensure_checkpoint_dir
from devicelens.sources.tables import ORDER_COL, is_file_order

ROWS_PER_BLOCK = 1_000_000


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                       rank_col: str = "rank", count_col: str | None = None,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order_cols`` inside each group; null is a group of its own.

    Rows with equal ``order_cols`` get different ranks, in no promised order.  With ``count_col`` the
    group size is added too.  An empty ``group_cols`` ranks the whole table.  ``rows_per_block`` sizes
    the blocks of delivery order.
    """
    groups, keys = list(group_cols), [*group_cols, *order_cols]
    if len(order_cols) == 1 and is_file_order(df, order_cols[0]):
        place = F.col(order_cols[0])
        block = F.struct(place["file"].alias("file"), F.floor(place["row"] / rows_per_block).alias("part"))
        tagged = df.withColumn("_blk", block)
        inside = F.row_number().over(Window.partitionBy(*groups, "_blk").orderBy(*order_cols))
        placed, first = tagged.withColumn("_at", inside), F.lit(1)
    else:
        ensure_checkpoint_dir(df.sparkSession)
        # The id is the partition's number, shifted, plus the row's number in the sorted partition.
        ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys) \
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
        placed = tagged = ordered.withColumn("_blk", F.shiftright("_at", 33))
        first = F.min("_at")
    counts = tagged.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_blk_n"), first.alias("_first"))
    counts = counts.withColumn("_offset", F.sum("_blk_n").over(Window.partitionBy(*groups).orderBy("_blk")) - F.col("_blk_n"))
    size = [F.sum("_blk_n").over(Window.partitionBy(*groups)).alias(count_col)] if count_col else []
    counts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in [*groups, "_blk"]], "_first", "_offset", *size)
    same = [placed[c].eqNullSafe(counts[f"_of_{c}"]) for c in [*groups, "_blk"]]
    out = placed.join(sized_broadcast(counts), same)
    return out.withColumn(rank_col, F.col("_at") - F.col("_first") + 1 + F.col("_offset")) \
        .drop("_blk", "_at", "_first", "_offset", *[f"_of_{c}" for c in [*groups, "_blk"]])


def with_position(df: DataFrame, order_col: str = ORDER_COL, position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row of a whole table in delivery order.

    It is the row's number in its file plus the rows of the files before it, so no row is moved or sorted.
    """
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = df.groupBy(F.col(order_col)["file"].alias("_file")).agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return df.join(sized_broadcast(files), F.col(order_col)["file"] == F.col("_file")) \
        .withColumn(position_col, F.col(order_col)["row"] + F.col("_before")).drop("_file", "_before")


def dense_codes(values: DataFrame, value_col: str, code_col: str = "code") -> DataFrame:
    """Number the distinct non-null values of ``value_col`` 0, 1, ... in ascending order.

    Strings sort in binary (UTF-8 byte) order.  The result is the vocabulary
    table (value, code); the fact table it came from is never sorted.
    """
    vocab = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = rank_within_groups(vocab, [], [value_col], rank_col="_r")
    return ranked.select(value_col, (F.col("_r") - 1).cast("int").alias(code_col))
