"""Centred principal components from a distributed covariance.

The mean vector and sample covariance are one aggregation pass (d(d+1)/2
covariances); the d x d eigenproblem is solved on the driver, and the
projection is a column expression, so scoring stays inside whole-stage
codegen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CenteredPCA:
    """Components by descending eigenvalue, each signed so its largest-magnitude entry is positive."""

    def __init__(self, k: int | None = None, prefix: str = "pc"):
        self.k, self.prefix = k, prefix
        self.mean: np.ndarray | None = None
        self.components: np.ndarray | None = None
        self.explained_variance: np.ndarray | None = None
        self.cols: list[str] = []

    def fit(self, df: DataFrame, cols) -> "CenteredPCA":
        self.cols = list(cols)
        d = len(self.cols)
        x = [F.col(c).cast("double") for c in self.cols]
        aggs = [F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]
        aggs += [F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
        row = df.agg(*aggs).first()
        self.mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        vals, vecs = vals[order], vecs[:, order]
        for j in range(d):
            lead = int(np.argmax(np.abs(vecs[:, j])))
            if vecs[lead, j] < 0:
                vecs[:, j] = -vecs[:, j]
        k = self.k or d
        self.components = vecs[:, :k].T
        self.explained_variance = vals[:k]
        return self

    def output_cols(self) -> list[str]:
        return [f"{self.prefix}{j + 1}" for j in range(len(self.components))]

    def transform(self, df: DataFrame) -> DataFrame:
        centred = [(F.col(c).cast("double") - F.lit(float(m))) for c, m in zip(self.cols, self.mean)]
        proj = []
        for j, comp in enumerate(self.components):
            proj.append(sum(v * F.lit(float(w)) for v, w in zip(centred, comp)).alias(self.output_cols()[j]))
        return df.select("*", *proj)
