"""Feature branches joined into one array, each with its own columns and weight."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(available: Sequence[str], wanted: Sequence[str] = ()) -> list[str]:
    """The wanted columns in their own order; none wanted means all. A name that does not exist is an error."""
    if unknown := [c for c in wanted if c not in available]:
        raise ValueError(f"no column is called {unknown}; there are {list(available)}")
    return list(wanted or available)


@dataclass(frozen=True)
class Branch:
    """Named columns of a feature table; a branch without columns takes all of them."""

    name: str
    columns: tuple[str, ...] = ()


class FeatureUnion:
    """Concatenates branches, every value multiplied by the weight of its branch (1 unless given)."""

    def __init__(self, branches: Sequence[Branch], weights: Mapping[str, float] | None = None):
        self.branches, self.weights = list(branches), dict(weights or {})
        if unknown := set(self.weights) - {b.name for b in self.branches}:
            raise ValueError(f"weights name no branch: {sorted(unknown)}")

    def columns(self, available: Sequence[str]) -> list[str]:
        """Source column of each value, in order; a column stands once for each branch that takes it."""
        return [c for branch in self.branches for c in select_columns(available, branch.columns)]

    def transform(self, df: DataFrame, feature_cols: Sequence[str], out_col: str = "features") -> DataFrame:
        """Add the joined features as an array of doubles."""
        weights = [float(self.weights.get(b.name, 1.0)) for b in self.branches for _ in select_columns(feature_cols, b.columns)]
        values = [F.col(c).cast("double") * F.lit(w) for c, w in zip(self.columns(feature_cols), weights)]
        return df.withColumn(out_col, F.array(*values))
