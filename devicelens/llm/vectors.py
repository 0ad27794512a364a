"""What the vector operators share: usable rows, distinct vectors, and their form inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from devicelens.llm.common import hash_part


def usable(vectors: DataFrame, vector: str = "embedding") -> Column:
    """True for vectors that have a direction: no null or non-finite component, not all zero.

    Vectors of another length than most take no part either.
    """
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count() \
        .orderBy(F.desc("count"), "n").first()
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == (lengths["n"] if lengths else -1)) & sound
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pd.Series) -> np.ndarray:
    """Vectors of a column as rows of length one, in double precision."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_rows(vectors: DataFrame, vector: str, at_most: int, count: int) -> np.ndarray:
    """About at_most of the vectors, chosen by their hash, as unit rows on the driver."""
    rows = vectors.where(hash_part(vector) < at_most / max(count, 1)).select(vector) \
        .orderBy(F.xxhash64(vector), vector).limit(at_most).toPandas()
    if not len(rows):
        rows = vectors.select(vector).limit(1).toPandas()
    return unit_rows(rows[vector])
