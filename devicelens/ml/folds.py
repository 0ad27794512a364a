"""Unshuffled stratified folds and the class vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelens.operators.ranking import rank_within_groups
from devicelens.sources.tables import ORDER_COL


def stratified_folds(train: DataFrame, label_col: str = "grp", k: int = 2,
                     order_col: str = ORDER_COL) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, consecutive blocks in delivery order.

    With n rows in a class, fold f takes ranks (f*n/k, (f+1)*n/k] rounded up,
    so for k = 2 the first ceil(n/2) rows are fold 0.  Ranks come from
    :func:`rank_within_groups`, so no class is gathered into one task.
    """
    ranked = rank_within_groups(train, [label_col], [order_col], rank_col="_rank", count_col="_n")
    # fold = number of boundaries ceil(f*n/k), f = 1..k-1, that the rank exceeds
    fold = sum((F.col("_rank") > F.ceil(F.col("_n") * f / k)).cast("int") for f in range(1, k))
    return ranked.withColumn("fold", F.lit(0) + fold).drop("_rank", "_n")


def class_table(train: DataFrame, label_col: str = "grp") -> DataFrame:
    """One row per class: its 0-based code in sorted order, device count and share.

    The table has one row per class, so the window over it is tiny.
    """
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("devices"))
    whole = Window.partitionBy()
    return counts.select(
        label_col,
        (F.row_number().over(Window.orderBy(label_col)) - 1).cast("int").alias("class_code"),
        "devices",
        (F.col("devices") / F.sum("devices").over(whole)).alias("share"))


def class_labels(train: DataFrame, label_col: str = "grp") -> list[str]:
    """Sorted class labels, collected: one value per class."""
    return [r[0] for r in train.select(label_col).distinct().orderBy(label_col).collect()]


def with_class_code(df: DataFrame, classes: list[str], label_col: str = "grp",
                    out_col: str = "label") -> DataFrame:
    """Add the integer class code of ``label_col`` (position in ``classes``)."""
    code = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1
    return df.withColumn(out_col, code.cast("int"))
