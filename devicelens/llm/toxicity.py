"""Toxicity classifier that is held to the same score when an identity term is swapped for another.

A logistic model over words and word stems. Beside the usual loss it pays for every difference between the
score of a labelled text and the score of its counterfactuals, in which a group's name is replaced by
another group's or left out. So a neutral mention of a group cannot carry weight by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import map_texts

# Names of groups; within a line any term may stand for any other.
IDENTITY_TERMS = (
    ("christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("woman", "man", "transgender", "nonbinary"),
    ("women", "men"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled"),
)
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features_of(words: set[str]) -> set[str]:
    """The words, and their first letters marked with a star."""
    out = set(words)
    for n in STEMS:
        out.update([w[:n] + "*" for w in words if len(w) >= n])
    return out


def counterfactuals(words: set[str], groups=IDENTITY_TERMS) -> list[set[str]]:
    """For each identity term of a text: the text with the next term of its group, and without any."""
    out = []
    for group in groups:
        for i, term in enumerate(group):
            if term in words:
                rest = words - {term}
                out += [rest | {group[(i + 1) % len(group)]}, rest]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scores(self, texts: list) -> np.ndarray:
        known = self.weights.keys()
        by_stem = {n: {w[:-1] for w in known if w[-1] == "*" and len(w) == n + 1} for n in STEMS}
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = words_of(text)
            found = list(words & known)
            for n, stems in by_stem.items():
                found += [s + "*" for s in {w[:n] for w in words} & stems]
            out[i] = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def fit(rows: list[tuple[set[str], int]], prior: float, max_features: int = 800, ridge: float = 0.05,
        fairness: float = 10.0, groups=IDENTITY_TERMS) -> ToxicityModel:
    """Fit on (words, label) pairs; prior is the share of label 1 among all labelled texts.

    The features are those that tell the labels apart best by the likelihood ratio of their counts.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    n = np.array([sum(y == k for _, y in rows) for k in (0, 1)], float)
    if not n.all():
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    counts = (Counter(), Counter())
    for words, label in rows:
        counts[label].update(features_of(words))
    names = sorted(f for f in counts[0].keys() | counts[1].keys() if counts[0][f] + counts[1][f] > 1)
    if not names:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    seen = np.array([[c[f] for f in names] for c in counts], float)
    expected = seen.sum(0) * (n / n.sum())[:, None]
    ratio = 2 * (seen * np.log(np.maximum(seen, 1e-9) / expected)).sum(0) + 2 * (
        (n[:, None] - seen) * np.log(np.maximum(n[:, None] - seen, 1e-9) / np.maximum(n[:, None] - expected, 1e-9))
    ).sum(0)
    names = [names[i] for i in np.argsort(-ratio, kind="stable")[:max_features]]
    place = {f: i for i, f in enumerate(names)}

    def row(words: set[str]) -> np.ndarray:
        out = np.zeros(len(names) + 1)
        out[[place[f] for f in features_of(words) if f in place]] = 1
        out[-1] = 1
        return out

    x, y = np.stack([row(words) for words, _ in rows]), np.array([label for _, label in rows], float)
    penalty = ridge * np.diag([1.0] * len(names) + [1e-6])
    for words, _ in rows:
        for other in counterfactuals(words, groups):
            change = row(words) - row(other)
            penalty += fairness * np.outer(change, change) / len(rows)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    bias = w[-1] + np.log(prior / (1 - prior)) - np.log(n[1] / n[0])
    return ToxicityModel(dict(zip(names, w[:-1].tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000, doc_id: str = "doc_id",
          text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on about max_labelled texts, half of each label, chosen by a hash of their ids.

    Rows without id or label are left out. Without both labels the score is the share of label 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()) \
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).distinct()
    count = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    rate = F.when(F.col("_label") == 1, max_labelled / 2 / max(count.get(1, 0), 1)) \
        .otherwise(max_labelled / 2 / max(count.get(0, 0), 1))
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < rate * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
    build = lambda: lambda values: {"words": [" ".join(sorted(words_of(t))) for t in values]}
    rows = map_texts(texts, "_text", build, "words string").select("words", "_label").distinct().collect()
    rows = sorted((r["words"], r["_label"]) for r in rows)
    return fit([(set(words.split()), y) for words, y in rows], count.get(1, 0) / max(sum(count.values()), 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", drop_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) from the whole text; null and empty texts get the score of no words."""
    return map_texts(docs, text, lambda: lambda values: {"toxicity": model.scores(values)}, "toxicity double",
                     drop_text)
