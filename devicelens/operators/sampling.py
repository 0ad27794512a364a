"""Exact-size samples and heads in delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelens.sources.tables import ORDER_COL, is_file_order


def sample_exact(df: DataFrame, n: int, seed: int = 0, order_col: str = ORDER_COL) -> DataFrame:
    """Exactly min(n, rows) distinct input rows, the same for the same seed and input.

    Rows are ranked by a seeded hash of their delivery position and the ``n``
    smallest kept: a distributed top-n (each task keeps its own n, then one
    merge), unlike ``sample(fraction)``, whose size varies.  Files count by name,
    so the sample stays the same when their folder moves.
    """
    place = F.col(order_col)
    parts = [F.substring_index(place["file"], "/", -1), place["row"]] if is_file_order(df, order_col) else [place]
    key = F.xxhash64(F.lit(seed), *parts)
    return df.orderBy(key, F.col(order_col)).limit(n).drop(order_col)


def head_rows(df: DataFrame, n: int = 5, order_col: str = ORDER_COL, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in delivery order, numbered 1..n."""
    if is_file_order(df, order_col):
        df = df.where(F.col(order_col)["row"] < n)  # no later row of a file can be among the first n
    top = df.orderBy(order_col).limit(n)
    pos = F.row_number().over(Window.orderBy(order_col)).cast("int")
    return top.select(pos.alias(position_col), *[c for c in df.columns if c != order_col])
