"""Feature selection: ANOVA F ranking and keep-if-important selection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelens.operators.joins import sized_broadcast


def anova_f_long(values: DataFrame, classes: DataFrame, feature_col: str, value_col: str,
                 label_col: str = "grp") -> DataFrame:
    """ANOVA F of every feature against the class, from sparse long-format values.

    ``values`` holds (entity, feature, value) for non-zero values only;
    ``classes`` holds (entity, label) for every entity, so zeros count.  With
    per-class sums S1 = sum x and S2 = sum x^2 over the n_g entities of a
    class, the between-class sum of squares is sum S1^2/n_g - (sum S1)^2/N and
    the within-class one sum (n_g S2 - S1^2)/n_g; classes without non-zero
    values add nothing to either.  The numerators n_g S2 - S1^2 are exact
    decimals, so a zero within-class sum of squares is detected exactly and
    such features are left out.
    """
    n_g = classes.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_g"))
    N = classes.agg(F.count(F.lit(1))).scalar()
    G = n_g.agg(F.count(F.lit(1))).scalar()
    entity = [c for c in classes.columns if c != label_col]
    sums = values.join(classes, entity, "inner").groupBy(feature_col, label_col).agg(
        F.sum(F.col(value_col).cast("decimal(20,0)")).alias("s1"),
        F.sum((F.col(value_col) * F.col(value_col)).cast("decimal(30,0)")).alias("s2"))
    per_class = sums.join(sized_broadcast(n_g), label_col, "inner").select(
        feature_col, "s1", "n_g",
        ((F.col("s1") * F.col("s1")).cast("decimal(38,12)") / F.col("n_g")).cast("decimal(38,12)").alias("sq"),
        (F.col("n_g").cast("decimal(20,0)") * F.col("s2") - F.col("s1") * F.col("s1")).alias("num"))
    # decimal sums are exact, so the score does not depend on the order rows are added in
    agg = per_class.groupBy(feature_col).agg(
        F.sum("s1").alias("t1"),
        F.sum("sq").alias("b1"),
        F.sum((F.col("num").cast("decimal(38,12)") / F.col("n_g")).cast("decimal(38,12)")).alias("within"),
        F.max((F.col("num") != 0).cast("int")).alias("has_within"))
    between = F.col("b1").cast("double") - F.col("t1").cast("double") * F.col("t1").cast("double") / N
    return agg.where(F.col("has_within") == 1).select(
        feature_col, ((between / (G - 1)) / (F.col("within").cast("double") / (N - G))).alias("f_score"))


def anova_f_columns(df: DataFrame, cols: Sequence[str], label_col: str) -> dict[str, float]:
    """ANOVA F of each numeric column against the class; 0 where a column does not vary at all.

    Per class and column one pass keeps count, mean and squared deviations, one row a class.
    """
    groups = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"), *[
        f(c).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("mean", F.avg), ("var", F.var_pop))]).collect()
    n = np.array([r["n"] for r in groups], float)
    scores = {}
    for i, c in enumerate(cols):
        means, within = np.array([r[f"mean{i}"] for r in groups]), n @ [r[f"var{i}"] for r in groups]
        between = n @ (means - n @ means / n.sum()) ** 2
        ratio = np.inf if within == 0 and between > 0 else between / within if within else 0.0
        scores[c] = float(ratio * (n.sum() - len(n)) / max(len(n) - 1, 1))
    return scores


def top_k(scored: DataFrame, score_col: str, key_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` highest scores (ties to the smaller key), ranked 1..k."""
    top = scored.orderBy(F.desc(score_col), F.asc(key_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(score_col), F.asc(key_col))).cast("int")
    return top.select(rank.alias(rank_col), *scored.columns)


def keep_important(importances: Sequence[float]) -> list[int]:
    """Indices of features whose importance is at least the mean importance."""
    imp = np.asarray(importances, dtype=float)
    if imp.size == 0:
        return []
    return [i for i, v in enumerate(imp) if v >= imp.mean() - 1e-12]
