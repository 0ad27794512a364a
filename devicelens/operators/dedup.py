"""Ordered deduplication: keep the first row per key in delivery order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.sources.tables import ORDER_COL


def keep_first(df: DataFrame, key: str | Sequence[str], cols: Sequence[str] | None = None,
               order_col: str = ORDER_COL) -> DataFrame:
    """One row per key: the values of its earliest row by ``order_col``.

    ``dropDuplicates`` keeps an arbitrary row; this keeps the first one.  It is
    a ``min_by`` aggregate, so each task pre-aggregates its rows before the
    shuffle and a key holding a large share of the rows never lands whole in
    one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])
